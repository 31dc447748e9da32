"""Write-side jobs: reruns change nothing, restarts resume, round trips
return what was written."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from chartkeep.plans import queries as q
from chartkeep.plans.warehouse import Warehouse
from chartkeep.sources import snapshots
from chartkeep.sources.fetch import fetch_distributed, tag_chart_requests
from chartkeep.streaming import health


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_csv_snapshots_round_trip(spark, sf_small, workdir):
    wh = Warehouse(spark, sf_small)
    tag = q.busiest_label(wh)
    snapshots.write_snapshots(wh.staged_artists, tag, workdir)
    back = snapshots.read_all_snapshots(spark, workdir)
    want = snapshots.snapshot_rows(wh.staged_artists, tag)
    assert _rows(back) == _rows(want)
    day = wh.run_dates()[0]
    files = sorted(f for f in os.listdir(workdir) if f.endswith(".csv"))
    assert f"{day}.csv" in files
    with open(os.path.join(workdir, f"{day}.csv"), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",name,listeners,playcount,rank,stats_date"


def test_fetch_stores_every_response(spark, sf_small, workdir):
    wh = Warehouse(spark, sf_small)
    calls = []

    def fake_fetch(method, arg, tag, query):
        # made-up responses for the test; no network is used
        assert query.startswith("method=tag.gettopartists&tag=") and "key" not in query
        calls.append(arg)
        return 200, '{"topartists":{"artist":[]}}'

    requests = tag_chart_requests(wh.raw.chart_tags, wh.latest_run_date())
    start = time.monotonic()
    stored = fetch_distributed(requests, fake_fetch, workdir, max_requests_per_second=1000.0, partitions=2)
    assert stored.count() == requests.count()
    assert stored.where(F.col("status") != 200).count() == 0
    assert time.monotonic() - start < 120


def test_streaming_health_restart_does_not_double(spark, sf_small, workdir):
    health.run_health_monitor(spark, sf_small, workdir, files_per_trigger=1)
    once = _rows(health.health_snapshot(spark, workdir))
    health.run_health_monitor(spark, sf_small, workdir, files_per_trigger=1)
    assert _rows(health.health_snapshot(spark, workdir)) == once
    assert once == _rows(q.response_status_summary(spark, sf_small).select(
        "stats_date", "method", "status", "rows", "responses", "bad_json"))


def test_csv_keeps_awkward_names(spark, workdir):
    """Names made up to need quoting, and a second export over the first."""
    names = ['say "hi"', "back\\slash", "two\nlines", "", " padded ", "007", "a,b"]
    for plays in (5, 6):
        rows = [(n, "Rock", 1, plays, i + 1, "2026-01-01") for i, n in enumerate(names)]
        df = spark.createDataFrame(rows, "name string, tag string, listeners long, playcount long, rank int, stats_date string")
        snapshots.write_snapshots(df.withColumn("stats_date", F.col("stats_date").cast("date")), "Rock", workdir)
        back = snapshots.read_snapshot(spark, workdir, "2026-01-01").orderBy("_c0").collect()
        assert [(r["name"], r["playcount"]) for r in back] == [(n, plays) for n in names]
