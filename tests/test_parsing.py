"""Parsing stored responses into chart rows and staging rows.

Every payload below is made up for the test; names, counters and bodies do
not come from any real service.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chartkeep.functions.json import is_bad_json
from chartkeep.operators import gaps, staging
from chartkeep.operators.calendar import run_calendar
from chartkeep.operators.responses import TRACKS, classify

DAY = dt.date(2026, 6, 1)
AT = dt.datetime(2026, 6, 1, 16, 30)


def calendar(spark):
    attempts = spark.createDataFrame(
        [(1, DAY, 1, "success", AT, AT)],
        "attempt_id long, run_date date, try_number int, state string, started_at timestamp, ended_at timestamp",
    )
    return run_calendar(attempts)


def chart_rows(spark, names, tag="heavy+metal"):
    body = json.dumps({"topartists": {"artist": [{"name": n, "url": f"u/{n}", "mbid": ""} for n in names], "@attr": {}}})
    return spark.createDataFrame(
        [(10, 1, DAY, tag, AT, 200, body)],
        "response_id long, attempt_id long, stats_date date, tag string, fetched_at timestamp, status int, body string",
    )


def per_artist(spark, rows, tag="heavy+metal"):
    """rows: (response_id, artist, status, body)."""
    return spark.createDataFrame(
        [(rid, 1, DAY, tag, artist, artist, AT, status, body) for rid, artist, status, body in rows],
        "response_id long, attempt_id long, stats_date date, tag string, artist string, request_arg string, "
        "fetched_at timestamp, status int, body string",
    )


def tracks_body(items):
    return json.dumps({"toptracks": {"track": items, "@attr": {"artist": "x"}}})


def test_chart_ranks_by_position(spark):
    cal = calendar(spark)
    chart = staging.extract_tag_charts(chart_rows(spark, ["A", "B", "C"]), cal)
    got = sorted((r["rank"], r["name"]) for r in chart.collect())
    assert got == [(1, "A"), (2, "B"), (3, "C")]


def test_artist_staging_takes_chart_name_rank_and_label(spark):
    cal = calendar(spark)
    chart = staging.extract_tag_charts(chart_rows(spark, ["Cher", "Rush"]), cal)
    info = json.dumps({"artist": {"name": "CHER", "stats": {"listeners": "10", "playcount": 3000000000}, "bio": {}}})
    staged = staging.stage_artists(per_artist(spark, [(1, "Cher", 200, info)]), chart, cal).collect()
    assert [(r["name"], r["tag"], r["listeners"], r["playcount"], r["rank"]) for r in staged] == [
        ("Cher", "Heavy Metal", 10, 3000000000, 1)
    ]


def test_two_tracks_in_order(spark):
    cal = calendar(spark)
    chart = staging.extract_tag_charts(chart_rows(spark, ["Cher"]), cal)
    body = tracks_body(
        [
            {"name": "T1", "playcount": "20", "listeners": "5", "@attr": {"rank": "1"}, "extra": [1]},
            {"name": "T2", "playcount": 10, "listeners": 4, "@attr": {"rank": "2"}},
        ]
    )
    staged = staging.stage_tracks(per_artist(spark, [(1, "Cher", 200, body)]), chart, cal).collect()
    assert sorted((r["name"], r["rank"], r["playcount"]) for r in staged) == [("T1", 1, 20), ("T2", 2, 10)]


@pytest.mark.parametrize(
    "body,expected",
    [
        (tracks_body([]), []),
        (tracks_body({"name": "Solo", "playcount": "1", "listeners": "1", "@attr": {"rank": "1"}}), ["Solo"]),
        ('{"error":6,"message":"made-up error"}', []),
        ('{"toptracks":{"track":[{"name":"Cut', []),
        (tracks_body([{"name": "Bad", "playcount": "n/a", "listeners": "1", "@attr": {"rank": "1"}},
                      {"name": "Good", "playcount": "2", "listeners": "1", "@attr": {"rank": "2"}}]), ["Good"]),
    ],
)
def test_track_payload_shapes(spark, body, expected):
    cal = calendar(spark)
    chart = staging.extract_tag_charts(chart_rows(spark, ["Cher"]), cal)
    staged = staging.stage_tracks(per_artist(spark, [(1, "Cher", 200, body)]), chart, cal).collect()
    assert sorted(r["name"] for r in staged) == expected


def test_truncated_names_collapse_to_best(spark):
    cal = calendar(spark)
    chart = staging.extract_tag_charts(chart_rows(spark, ["Cher"]), cal)
    stem = "Live at the Hall " * 5  # 85 characters, made-up title
    body = tracks_body(
        [
            {"name": stem + "A", "playcount": "5", "listeners": "1", "@attr": {"rank": "1"}},
            {"name": stem + "B", "playcount": "9", "listeners": "1", "@attr": {"rank": "2"}},
        ]
    )
    staged = staging.stage_tracks(per_artist(spark, [(1, "Cher", 200, body)]), chart, cal).collect()
    assert [(r["name"], r["playcount"], r["rank"]) for r in staged] == [(stem[:80] + "...", 9, 2)]


def test_album_names_are_not_truncated(spark):
    cal = calendar(spark)
    chart = staging.extract_tag_charts(chart_rows(spark, ["Cher"]), cal)
    long_name = "B" * 81
    body = json.dumps({"topalbums": {"album": [{"name": long_name, "playcount": "7"}, {"name": "Two", "playcount": "3"}]}})
    staged = staging.stage_albums(per_artist(spark, [(1, "Cher", 200, body)]), chart, cal).collect()
    assert sorted((r["name"], r["playcount"], r["artist"]) for r in staged) == [(long_name, 7, "Cher"), ("Two", 3, "Cher")]


def test_quarantine_reasons_and_supersession(spark):
    cal = calendar(spark)
    charts = chart_rows(spark, ["Cher"])
    chart = staging.extract_tag_charts(charts, cal)
    good = json.dumps({"artist": {"name": "Cher", "stats": {"listeners": "1", "playcount": "2"}}})
    artists = per_artist(
        spark,
        [
            (1, "Cher", None, None),
            (2, "Cher", 429, '{"error":29,"message":"made-up quota"}'),
            (3, "Cher", 200, "<html>made-up outage</html>"),
            (4, "Cher", 200, '{"error":6,"message":"made-up"}'),
            (5, "Cher", 200, '{"other":{}}'),
            (6, "Cher", 200, json.dumps({"artist": {"name": "Cher", "stats": {"listeners": "-", "playcount": "2"}}})),
            (7, "Cher", 200, good),
        ],
    )
    empty = per_artist(spark, [])
    q = staging.quarantine(charts, artists, empty, empty, chart, cal).collect()
    got = sorted((r["response_id"], r["reason"], r["superseded"]) for r in q)
    assert got == [
        (1, "no_body", True),
        (2, "http_error", True),
        (3, "bad_json", True),
        (4, "api_error", True),
        (5, "bad_shape", True),
        (6, "bad_value", True),
    ]


def _staged(spark, method, bodies):
    """Classify made-up bodies of one method; reasons and payloads by id."""
    from chartkeep.operators.responses import METHODS, classify

    rows = [(i, "2026-01-01", "rock", "a", "2026-01-01 16:00:00", 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id long, stats_date string, tag string, artist string, fetched_at string, status int, body string")
    return {r["response_id"]: r for r in classify(METHODS[method], df).collect()}


def test_strict_reasons(spark):
    """Made-up bodies, each with one fault."""
    got = _staged(
        spark,
        "tracks",
        ['{"toptracks":{"track":[]}} x', '{"error":null,"toptracks":{"track":[]}}', '{"toptracks":[]}', "[]", "123", '{"toptracks":', '{"toptracks":{"track":[]}}'],
    )
    assert [got[i]["reason"] for i in range(7)] == ["bad_json", "api_error", "bad_shape", "bad_shape", "bad_shape", "bad_json", None]
    assert _staged(spark, "artist", ['{"artist":"x"}'])[0]["reason"] == "bad_shape"


def test_an_odd_element_is_rejected_alone(spark):
    good = '{"name":"t","playcount":"5","listeners":4,"@attr":{"rank":"1"}}'
    row = _staged(spark, "tracks", [f'{{"toptracks":{{"track":["stray",{good},{good.replace(chr(34) + "t" + chr(34), "123")}]}}}}'])[0]
    assert row["reason"] == "bad_value" and row["usable"]
    assert [(e["name"], e["playcount"], e["valid"]) for e in row["payload"]] == [(None, None, False), ("t", 5, True), (None, 5, False)]


@pytest.mark.parametrize(
    "body, parses",
    [
        ('{"a":1}', True), (' \n[1, 2] ', True), ("null", True), ('"x"', True), ("7", True), ('{"a":1,"a":2}', True),
        ('{"a":1}]', False), ('{"a":1}],[', False), ('{"a":1}{"a":1}', False), ('{"a":1},{"a":1}', False), ('{"a":1},', False),
        ('{"a":1}}', False), ('{"a":', False), ("", False), ("  ", False), ("<html>", False), ("1],[2", False),
    ],
)
def test_a_body_is_exactly_one_value(spark, body, parses):
    row = spark.createDataFrame([(body,)], "body string").select(is_bad_json(F.col("body"))).first()
    assert row[0] is not parses


def test_fractions_are_no_counters_and_repeated_members_no_fault(spark):
    item = '{"name":"%s","playcount":%s,"listeners":"1","@attr":{"rank":1},"url":"a","url":"b"}'
    bodies = ",".join(item % pair for pair in [("whole", "5"), ("text", '"6"'), ("fraction", "5.0"), ("power", "5e0"), ("truth", "true")])
    found = _staged(spark, "tracks", ['{"toptracks":{"track":[%s]}}' % bodies])[0]
    assert found["reason"] == "bad_value"
    assert [(e["name"], e["playcount"]) for e in found["payload"] if e["valid"]] == [("whole", 5), ("text", 6)]


def test_a_name_listed_twice_is_staged_once(spark):
    cal = calendar(spark)
    chart = staging.extract_tag_charts(chart_rows(spark, ["Rush", "Cher", "Rush"]), cal)
    info = json.dumps({"artist": {"name": "Rush", "stats": {"listeners": "10", "playcount": "20"}}})
    staged = staging.stage_artists(per_artist(spark, [(1, "Rush", 200, info)]), chart, cal).collect()
    assert [(r["name"], r["rank"]) for r in staged] == [("Rush", 1)]


def test_every_gap_is_listed_once_with_its_place(spark):
    cal = calendar(spark)
    charts = chart_rows(spark, ["Cher", None, "Rush", "Cher", "Abba"])
    chart = staging.extract_tag_charts(charts, cal)
    track = lambda **fields: {"name": "T", "playcount": 1, "listeners": "1", "@attr": {"rank": 1}, **fields}
    tracks = [track(), track(name=5), track(name="P", playcount="n/a"), track(name="L", listeners=-1), track(name="R", **{"@attr": {}})]
    info = json.dumps({"artist": {"name": "Cher", "stats": {"listeners": 1, "playcount": 1}}})
    albums = json.dumps({"topalbums": {"album": [{"name": "A", "playcount": 5}, {"name": "B"}]}})
    responses = {
        "chart": charts,
        "artist": per_artist(spark, [(1, "Cher", 200, info), (2, "Rush", 500, None), (3, "Abba", 200, info)]),
        "tracks": per_artist(spark, [(1, "Cher", 200, tracks_body(tracks)), (2, "Rush", 200, tracks_body([])), (3, "Abba", 200, "{")]),
        "albums": per_artist(spark, [(n, name, 200, albums) for n, name in enumerate(("Cher", "Rush", "Not charted"))]),
    }
    tags = spark.createDataFrame([("heavy+metal", True), ("doom", True), ("old", False)], "tag string, enabled boolean")
    found = gaps.staging_gaps(responses, chart, tags, cal).where(F.col("stats_date") == F.lit(DAY)).drop("stats_date").collect()
    metal = "heavy+metal"
    assert sorted(map(tuple, found), key=str) == sorted([
        ("chart", "doom", None, 0, "no_answer", None), ("chart", metal, None, 2, "no_name", None),
        ("artist", metal, "Rush", 0, "unusable_answer", None), ("tracks", metal, "Abba", 0, "unusable_answer", None),
        ("tracks", metal, "Cher", 2, "no_name", None), ("tracks", metal, "Cher", 3, "bad_playcount", "P"),
        ("tracks", metal, "Cher", 4, "bad_listeners", "L"), ("tracks", metal, "Cher", 5, "bad_rank", "R"),
        ("albums", metal, "Abba", 0, "no_answer", None),
        ("albums", metal, "Cher", 2, "bad_playcount", "B"), ("albums", metal, "Rush", 2, "bad_playcount", "B"),
    ], key=str)


def test_each_member_of_a_list_element_is_read_once(spark):
    columns = "response_id string, stats_date date, tag string, artist string, fetched_at timestamp, status int, body string"
    plan = classify(TRACKS, spark.createDataFrame([], columns))._jdf.queryExecution().analyzed().toString()
    # A type is asked for each of the four members, and for the list if it is a single object.
    assert plan.lower().count("schemaofvariant") + plan.lower().count("schema_of_variant") <= 5
