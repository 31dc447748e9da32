"""From tags to staging with a fetch function made up for these tests."""

import datetime as dt
import json

from chartkeep import schemas
from chartkeep.plans import fetching
from chartkeep.sources.fetch import rate_capped

DAY = dt.date(2024, 3, 1)


def _fetch(method, arg, tag, query):
    """Two charts that share an artist; the other one has no usable info."""
    if method == "tag.gettopartists":
        names = {"rock": ["Ann & Co", "Bo"], "pop": ["Ann & Co"]}[arg]
        return 200, json.dumps({"topartists": {"artist": [{"name": n} for n in names]}})
    if method == "artist.getinfo":
        good = {"artist": {"name": "x", "stats": {"listeners": "7", "playcount": "70"}}}
        return (200, json.dumps(good)) if arg == "Ann+%26+Co" else (None, None)
    kind = "track" if method == "artist.gettoptracks" else "album"
    items = [{"name": n, "playcount": p, "listeners": 1, "@attr": {"rank": "1"}} for n, p in (("s", 5), ("s", 6), ("t", 1), (None, 9))]
    return 200, json.dumps({f"top{kind}s": {kind: items if arg != "Bo" else []}})


def test_from_tags_to_staging(spark, workdir):
    tags = spark.createDataFrame([("rock", True), ("pop", True), ("jazz", False)], "tag string, enabled boolean")
    calendar = spark.createDataFrame([(DAY, 5, 1, 1, False)], schemas.RUN_CALENDAR)
    send = rate_capped(_fetch, max_requests_per_second=1000.0, partitions=2)
    expected = [
        (DAY, "pop", 1, "Ann & Co", 7, 70, 2, 7, 2, 7),
        (DAY, "rock", 1, "Ann & Co", 7, 70, 2, 7, 2, 7),
        (DAY, "rock", 2, "Bo", None, None, 0, 0, 0, 0),
    ]
    for fetches in (1, 2):
        got = fetching.fetch_to_staging(tags, calendar, send, workdir)
        assert sorted(map(tuple, got.collect())) == expected
        # Two charts and three requests for each of two names; none is lost by a second fetch.
        assert spark.read.parquet(f"{workdir}/responses").count() == 8 * fetches
    assert spark.read.parquet(f"{workdir}/staging_artists_daily").count() == 2
    reasons = {r["reason"] for r in spark.read.parquet(f"{workdir}/quarantine").collect()}
    assert reasons == {"no_body", "bad_value"}
