"""Change feed, compact album history, play series and concentration: small
histories made up for these tests, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartkeep.operators import history
from chartkeep.plans import queries as q


def _day(n):
    return dt.date(2024, 3, n)


def test_play_series_fills_days_between_staged_ones(spark):
    rows = [("a", _day(1), 10), ("a", _day(1), 8), ("a", _day(5), 30), ("a", _day(6), 27), ("A", _day(2), 1)]
    staged = spark.createDataFrame(rows, "name string, stats_date date, playcount long")
    got = sorted(map(tuple, history.daily_play_series(staged).collect()), key=lambda r: (r[0], r[1]))
    assert got == [
        ("A", _day(2), True, 1.0, None),
        ("a", _day(1), True, 10.0, None),
        ("a", _day(2), False, 15.0, 5.0),
        ("a", _day(3), False, 20.0, 5.0),
        ("a", _day(4), False, 25.0, 5.0),
        ("a", _day(5), True, 30.0, 5.0),
        ("a", _day(6), True, 27.0, -3.0),
    ]


def test_concentration(spark):
    facts = [(1, 50), (1, 30), (1, 20), (2, 4), (2, 3), (2, 3), (3, 0), (3, 0)]
    fact = spark.createDataFrame([(_day(1), a, p) for a, p in facts], "stats_date date, artist_id long, playcount long")
    dim = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, "z")], "artist_id long, artist_name string")
    got = sorted(tuple(r)[1:] for r in history.catalogue_concentration(fact, dim).collect())
    assert got == [(1, "x", 3, 100, 0.5, 1), (2, "y", 3, 10, 0.4, 2), (3, "z", 2, 0, None, None)]


def test_compact_albums_restart_when_a_count_returns(spark):
    counts = [5, 5, 7, 5, 5]
    rows = [
        (10 + i, 1, 2, "n", c, d, _day(i + 1), _day(i + 2), "No" if i < 4 else "Yes")
        for i, (c, d) in enumerate(zip(counts, [5, 0, 2, -2, 0]))
    ]
    dim = spark.createDataFrame(
        rows,
        "id long, album_id long, artist_id long, album_name string, playcount long, new_plays long, "
        "effective_date date, expiration_date date, last_known string",
    )
    got = sorted(map(tuple, history.compact_albums(dim).collect()))
    assert got == [
        (10, 1, 2, "n", 5, 5, _day(1), _day(3), "No", 2),
        (12, 1, 2, "n", 7, 2, _day(3), _day(4), "No", 1),
        (13, 1, 2, "n", 5, -2, _day(4), _day(6), "Yes", 2),
    ]


def test_forecast_beats_the_last_count(spark, sf_mid):
    forecast = q.forecast_artist_plays(spark, sf_mid)
    staged = q.stage_artists_daily(spark, sf_mid).groupBy("name", F.col("stats_date").alias("day")).agg(F.max("playcount").alias("truth"))
    error, naive = F.abs(F.col("plays") - F.col("truth")), F.abs(F.col("last_plays") - F.col("truth"))
    n, near, total, before = forecast.join(staged, ["name", "day"]).agg(
        F.count("truth"), F.avg((error <= naive).cast("int")), F.sum(error), F.sum(naive)
    ).first()
    assert n > 0 and near >= 0.8 and total <= before / 2, (n, near, total, before)


def test_forecast_of_names_staged_once(spark):
    days = [dt.date(2026, 1, d) for d in (1, 3, 5)]
    rows = [("A", day, 100 + 10 * i) for i, day in enumerate(days)] + [("B", days[2], 60), ("A", dt.date(2026, 1, 6), 10**9)]
    staged = spark.createDataFrame(rows, "name string, stats_date date, playcount long")
    got = {(r["name"], r["day"].day): (r["last_plays"], r["plays"]) for r in history.forecast_plays(staged, days[2]).collect()}
    assert len(got) == 14 and got["A", 6] == (120, 125.0) and got["A", 12] == (120, 155.0)
    assert got["B", 7] == (60, pytest.approx(60 + 2 * 60 * 20 / (120 * 4)))
