"""Properties on random made-up histories: daily steps equal the rebuild,
each key has one current version, intervals meet, deltas sum to the latest
counter, and ids never change."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartkeep import schemas
from chartkeep.operators import dims as dimops
from chartkeep.operators import invariants, reports, scd2

DAYS = [dt.date(2026, 6, d) for d in range(1, 6)]

histories = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "a", "A B"]),
        st.sampled_from(["Rock", "Pop"]),
        st.integers(0, 4),
        st.integers(1, 50),
        st.integers(0, 10**10),
    ),
    min_size=1,
    max_size=14,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_random_histories(spark, rows):
    staged = spark.createDataFrame(
        [(n, t, p // 3, p, r, DAYS[d]) for n, t, d, r, p in rows],
        "name string, tag string, listeners long, playcount long, rank int, stats_date date",
    )
    calendar = spark.createDataFrame([(d, i + 1) for i, d in enumerate(DAYS)], "run_date date, run_seq int")
    observed = dimops.observed_artists(staged)
    rebuilt = scd2.rebuild(scd2.ARTISTS, observed, calendar)

    violations = invariants.check_dimension(scd2.ARTISTS, rebuilt, "artists")
    assert violations.count() == 0

    stored = spark.createDataFrame([], scd2.ARTISTS.schema).select(*scd2.ARTISTS.stored)
    for day in DAYS:
        today = observed.where(F.col("effective_date") == F.lit(day))
        stored = stored.unionByName(
            scd2.daily_step(scd2.ARTISTS, stored, today, day, allow_empty=True).select(*scd2.ARTISTS.stored)
        ).checkpoint()
    replayed = scd2.with_closing(scd2.ARTISTS, stored)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, rebuilt.collect()))


chart_rows = st.lists(
    st.tuples(
        st.sampled_from(["Rock", "Pop", "Jazz", "Folk", "rock", "Émo"]),
        st.sampled_from(["A", "B", "C", "a", "D E", None]),
    ),
    max_size=30,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(chart_rows)
def test_tag_chart_overlap_matches_brute_force(spark, rows):
    # Made-up chart rows; one name is put on every tag and some rows repeat.
    every = [(t, "Everywhere") for t in ["Rock", "Pop", "Jazz", "Folk", "rock", "Émo"]]
    rows = rows + every + rows[:3]
    chart = spark.createDataFrame(rows, "tag string, name string")
    got = {(r.tag_a, r.tag_b): (r.shared, r.jaccard) for r in reports.tag_chart_overlap(chart).collect()}

    sets = {}
    for tag, name in rows:
        if name is not None:
            sets.setdefault(tag, set()).add(name)
    want = {}
    for a in sets:
        for b in sets:
            if a < b:
                shared = len(sets[a] & sets[b])
                if shared:
                    want[(a, b)] = (shared, shared / len(sets[a] | sets[b]))
    assert set(got) == set(want)
    for k, (shared, jac) in want.items():
        assert got[k][0] == shared
        assert abs(got[k][1] - jac) < 1e-12


def test_every_broken_rule_is_reported(spark):
    day = DAYS[0]
    # Made-up versions that break each rule.
    rows = [
        (1, 7, 3, "A", 5, 5, day, DAYS[1], "Yes"),  # ends on the wrong day; two current versions
        (2, 8, 3, "A", 9, 5, DAYS[2], schemas.OPEN_END, "Yes"),  # another id; 5 + 5 plays are not 9
        (3, 9, 4, "B", 2, 2, day, schemas.OPEN_END, "Yes"),
    ]
    cols = "id long, album_id long, artist_id long, album_name string, playcount long, new_plays long, effective_date date, expiration_date string, last_known string"
    dim = spark.createDataFrame([(*r[:7], str(r[7]), r[8]) for r in rows], cols)
    dim = dim.withColumn("expiration_date", F.col("expiration_date").cast("date"))
    fact = spark.createDataFrame([(day, 9), (DAYS[2], 10), (DAYS[1], 10)], "stats_date date, album_id long")
    found = invariants.dimension_invariant_check({"albums": (scd2.ALBUMS, dim)}, [(fact, dim, "album_id", "albums")])
    assert {tuple(row) for row in found.collect()} == {
        ("albums", 7, "one_current", str(day)), ("albums", 7, "delta_sum", str(day)), ("albums", 7, "intervals", str(day)),
        ("albums", 7, "stable_id", str(day)), ("albums", 10, "fact_ids", str(DAYS[1])),
    }
    # The versions are dealt out by their key once, for all rules.
    plan = invariants.check_dimension(scd2.ALBUMS, dim, "albums")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
