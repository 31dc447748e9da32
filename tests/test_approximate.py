"""Approximate reports stay within their stated error bounds."""

from pyspark.sql import functions as F

from chartkeep.plans import queries as q
from chartkeep.plans.warehouse import Warehouse


def test_distinct_artists_within_bounds(spark, sf_mid):
    approx = {(r["tag"], r["month"]): r["approx_artists"] for r in q.approx_distinct_artists_by_tag_month(spark, sf_mid).collect()}
    chart = Warehouse(spark, sf_mid).chart
    exact = {
        (r["tag"], r["month"]): r["n"]
        for r in chart.groupBy("tag", F.trunc("stats_date", "month").alias("month"))
        .agg(F.countDistinct("name").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_bounds(spark, sf_mid):
    got = q.approx_track_playcount_quantiles(spark, sf_mid).collect()
    tracks = Warehouse(spark, sf_mid).staged_tracks
    per_day = {}
    for r in tracks.select("stats_date", "playcount").collect():
        per_day.setdefault(r["stats_date"], []).append(r["playcount"])
    assert {r["stats_date"] for r in got} == set(per_day)
    for r in got:
        values = per_day[r["stats_date"]]
        n = len(values)
        assert r["tracks"] == n
        for target, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            assert sum(x < v for x in values) / n <= target + 0.01
            assert sum(x <= v for x in values) / n >= target - 0.01
