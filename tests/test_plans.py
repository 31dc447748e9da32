"""Plan shape: day filters reach the raw scans, only needed columns are read,
and the staging and dimension plans run no Python on executors."""

from pyspark.sql import functions as F

from chartkeep.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_response_scans(spark, sf_small):
    wh = Warehouse(spark, sf_small)
    day = wh.run_dates()[0]
    plan = _plan(wh.staged_artists.where(F.col("stats_date") == F.lit(day)))
    assert plan.count(f"EqualTo(stats_date,{day})") >= 2


def test_no_python_in_staging_and_dimensions(spark, sf_small):
    wh = Warehouse(spark, sf_small)
    for df in (wh.staged_artists, wh.staged_tracks, wh.staged_albums, wh.dim_artists, wh.dim_tracks, wh.dim_albums):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_bodies_are_not_shuffled(spark, sf_small):
    wh = Warehouse(spark, sf_small)
    plan = wh.staged_tracks._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "body" not in line


def test_charts_are_parsed_once_for_all_dimensions(spark, sf_small):
    wh = Warehouse(spark, sf_small)
    assert wh.observed_artists.count()
    files = wh.staged_tracks.inputFiles() + wh.staged_albums.inputFiles()
    assert files and not [f for f in files if "chart_responses" in f]


def test_responses_are_parsed_once_for_staging_and_quarantine(spark, sf_small):
    wh = Warehouse(spark, sf_small)
    before = {tuple(row) for row in wh.quarantine.collect()}
    wh = Warehouse(spark, sf_small)
    wh.classify_once()
    assert {tuple(row) for row in wh.quarantine.collect()} == before
    for df in (wh.quarantine, wh.staged_artists, wh.staged_tracks, wh.staged_albums):
        assert not df.inputFiles()
