"""Type 2 rules on hand-computed histories, and the daily step against the
one-pass rebuild.  All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartkeep.operators import dims as dimops
from chartkeep.operators import scd2

D = [dt.date(2026, 6, d) for d in range(1, 8)]
OPEN = dt.date(9999, 12, 31)


def cal(spark, days):
    return spark.createDataFrame([(d, i + 1) for i, d in enumerate(days)], "run_date date, run_seq int")


def staged_artists(spark, rows):
    """rows: (name, tag, listeners, playcount, rank, day)."""
    return spark.createDataFrame(rows, "name string, tag string, listeners long, playcount long, rank int, stats_date date")


def rebuild_artists(spark, rows, days):
    return scd2.rebuild(scd2.ARTISTS, dimops.observed_artists(staged_artists(spark, rows)), cal(spark, days))


def test_one_artist_history(spark):
    rows = [("A", "Rock", 100, 1000, 5, D[0]), ("A", "Rock", 110, 1200, 3, D[1]), ("A", "Rock", 108, 1500, 7, D[4])]
    dim = rebuild_artists(spark, rows, D[:5]).orderBy("effective_date").collect()
    got = [
        (r["effective_date"], r["max_rank"], r["current_rank"], r["listeners"], r["new_listeners"], r["playcount"],
         r["new_plays"], r["consecutive_times_in_top_50"], r["expiration_date"], r["last_known"])
        for r in dim
    ]
    assert got == [
        (D[0], 5, 5, 100, 100, 1000, 1000, 1, D[1], "No"),
        (D[1], 3, 3, 110, 10, 1200, 200, 2, D[2], "No"),
        (D[2], 3, None, 110, 0, 1200, 0, 2, D[4], "No"),
        (D[4], 3, 7, 108, -2, 1500, 300, 3, OPEN, "Yes"),
    ]
    assert [r["id"] for r in dim] == [1, 2, 3, 4]
    assert {r["artist_id"] for r in dim} == {0}


def test_one_album_carried_forward(spark):
    obs = spark.createDataFrame(
        [(0, "X", 1000, D[0]), (0, "X", 1200, D[1]), (0, "X", 1500, D[4])],
        "artist_id long, album_name string, playcount long, effective_date date",
    )
    dim = scd2.rebuild(scd2.ALBUMS, obs, cal(spark, D[:5])).orderBy("effective_date").collect()
    got = [(r["effective_date"], r["playcount"], r["new_plays"], r["expiration_date"]) for r in dim]
    assert got == [
        (D[0], 1000, 1000, D[1]),
        (D[1], 1200, 200, D[2]),
        (D[2], 1200, 0, D[3]),
        (D[3], 1200, 0, D[4]),
        (D[4], 1500, 300, OPEN),
    ]


def test_tag_switch_keeps_artist_id(spark):
    rows = [("A", "X", 1, 10, 1, D[0]), ("A", "Y", 2, 20, 1, D[1])]
    dim = rebuild_artists(spark, rows, D[:2]).collect()
    by = {(r["artist_tag"], r["effective_date"]): r for r in dim}
    assert by[("X", D[1])]["current_rank"] is None
    assert by[("Y", D[1])]["new_plays"] == 20
    assert {r["artist_id"] for r in dim} == {0}


def test_ids_dense_by_first_date_then_name(spark):
    rows = [("B", "X", 1, 1, 1, D[0]), ("A", "X", 1, 1, 2, D[1]), ("C", "X", 1, 1, 3, D[0])]
    ids = {r["artist_name"]: r["artist_id"] for r in rebuild_artists(spark, rows, D[:2]).collect()}
    assert ids == {"B": 0, "C": 1, "A": 2}


def test_concatenated_keys_stay_separate(spark):
    obs = spark.createDataFrame(
        [(0, "ab", "c", 1, 1, 1, D[0]), (1, "a", "bc", 1, 1, 1, D[0])],
        "artist_id long, artist string, track_name string, listeners long, playcount long, current_rank int, effective_date date",
    ).drop("artist")
    dim = scd2.rebuild(scd2.TRACKS, obs, cal(spark, D[:1]))
    assert dim.count() == 2


def _steps_equal_rebuild(spark, spec, observed, days):
    calendar = cal(spark, days)
    rebuilt = scd2.rebuild(spec, observed, calendar)
    stored = spark.createDataFrame([], spec.schema).select(*spec.stored)
    for day in days:
        today = observed.where(F.col("effective_date") == F.lit(day))
        rows = scd2.daily_step(spec, stored, today, day, allow_empty=True)
        again = scd2.daily_step(spec, stored, today, day, allow_empty=True)
        assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, again.collect()))
        stored = stored.unionByName(rows.select(*spec.stored)).checkpoint()
    replayed = scd2.with_closing(spec, stored)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, rebuilt.select(*spec.columns).collect()))


def test_daily_steps_equal_rebuild_artists(spark):
    rows = [
        ("A", "X", 1, 10, 2, D[0]), ("B", "X", 1, 10, 1, D[0]), ("A", "Y", 1, 10, 4, D[0]),
        ("A", "X", 2, 12, 1, D[1]), ("C", "Y", 5, 50, 1, D[1]),
        ("B", "X", 3, 30, 2, D[3]), ("A", "Y", 2, 15, 3, D[3]),
        ("C", "X", 6, 60, 1, D[4]),
    ]
    observed = dimops.observed_artists(staged_artists(spark, rows))
    _steps_equal_rebuild(spark, scd2.ARTISTS, observed, D[:5])


def test_daily_steps_of_many_rows_equal_rebuild(spark, monkeypatch):
    """As if no day had few enough rows to be numbered by one task."""
    monkeypatch.setattr(scd2, "_FEW_ROWS", -1)
    test_daily_steps_equal_rebuild_artists(spark)


def test_daily_steps_equal_rebuild_albums(spark):
    obs = spark.createDataFrame(
        [(0, "X", 1, D[0]), (0, "Y", 2, D[0]), (1, "X", 3, D[1]), (0, "X", 4, D[2]), (1, "Z", 5, D[3])],
        "artist_id long, album_name string, playcount long, effective_date date",
    )
    _steps_equal_rebuild(spark, scd2.ALBUMS, obs, D[:4])


def test_empty_dimension_starts_ids_at_zero_and_one(spark):
    rows = [("B", "X", 1, 1, 1, D[0]), ("A", "X", 1, 1, 2, D[0]), ("A", "Y", 1, 1, 3, D[0])]
    empty = spark.createDataFrame([], scd2.ARTISTS.schema)
    out = scd2.daily_step(scd2.ARTISTS, empty, dimops.observed_artists(staged_artists(spark, rows)), D[0]).collect()
    got = sorted((r["id"], r["artist_id"], r["artist_name"], r["artist_tag"]) for r in out)
    assert got == [(1, 0, "A", "X"), (2, 0, "A", "Y"), (3, 1, "B", "X")]


def test_empty_day_is_refused_unless_allowed(spark):
    prior = scd2.rebuild(scd2.ARTISTS, dimops.observed_artists(staged_artists(spark, [("A", "X", 1, 1, 1, D[0])])), cal(spark, D[:1]))
    none = dimops.observed_artists(staged_artists(spark, []))
    with pytest.raises(scd2.EmptyDayError):
        scd2.daily_step(scd2.ARTISTS, prior, none, D[1])
    rows = scd2.daily_step(scd2.ARTISTS, prior, none, D[1], allow_empty=True).collect()
    assert [(r["artist_name"], r["current_rank"], r["new_plays"]) for r in rows] == [("A", None, 0)]
