"""Classifying stored API responses and choosing the one each request uses.

Every response of a final attempt is parsed once, in the scan stage, into a
small payload (the chart list, the artist counters, or the track or album
list).  Bodies never reach a shuffle: the choice of the response a request
uses, the join to chart rows and the quarantine all work on the payload.

A response is rejected for the first reason that applies:

``no_body``     status or body is NULL (a timeout)
``http_error``  status is not 200
``bad_json``    the body is not exactly one JSON value
``api_error``   the body is an object with a top-level ``error`` member, even null
``bad_shape``   the expected object or list is missing
``bad_value``   an artist counter is invalid, or a list element has a missing
                name or an invalid counter or rank

Lists with a ``bad_value`` element are still used: their valid elements are
staged.  Artist info with an invalid counter is not.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartkeep.functions.json import digits_member, digits_to_int, digits_to_long, is_object, list_member, member, parse_body, text_member


@dataclass(frozen=True)
class Method:
    """How to read the responses of one API method."""

    name: str  # 'chart', 'artist', 'tracks' or 'albums'
    root: str  # top-level member holding the payload
    list_member: str | None  # list inside the root, or None for an object payload

    @property
    def request_key(self) -> list[str]:
        return ["stats_date", "tag"] if self.name == "chart" else ["stats_date", "tag", "artist"]


CHART = Method("chart", "topartists", "artist")
ARTIST = Method("artist", "artist", None)
TRACKS = Method("tracks", "toptracks", "track")
ALBUMS = Method("albums", "topalbums", "album")
METHODS = {m.name: m for m in (CHART, ARTIST, TRACKS, ALBUMS)}


# The members read of each list element.  A variant keeps its JSON type.
_ELEMENTS = {
    "chart": "struct<name:variant,url:string,mbid:string>",
    "tracks": "struct<name:variant,playcount:variant,listeners:variant,`@attr`:struct<rank:variant>>",
    "albums": "struct<name:variant,playcount:variant>",
}


def _typed_elements(method: Method, items: Column) -> Column:
    """Turn list elements (see ``_ELEMENTS``) into typed values with a validity
    flag, each alone.

    An expression in a lambda is worked out wherever it is used, so the values are
    made in steps: text, then numbers, then the flag.
    """
    if method is CHART:
        named = F.transform(items, lambda e: F.struct(text_member(e["name"]).alias("name"), e["url"], e["mbid"]))
        return F.transform(named, lambda e: F.struct(e["name"], e["url"], e["mbid"], e["name"].isNotNull().alias("valid")))
    counters = {"playcount": (lambda e: e["playcount"], digits_to_long)}
    if method is TRACKS:
        counters["listeners"] = (lambda e: e["listeners"], digits_to_long)
        counters["rank"] = (lambda e: e["@attr"]["rank"], digits_to_int)
    columns = ["name", *counters]

    def text(e: Column) -> Column:
        return F.struct(text_member(e["name"]).alias("name"), *[digits_member(get(e)).alias(c) for c, (get, _) in counters.items()])

    def numbers(e: Column) -> Column:
        return F.struct(e["name"], *[read(e[c]).alias(c) for c, (_, read) in counters.items()])

    def checked(e: Column) -> Column:
        valid = reduce(lambda a, b: a & b, [e[c].isNotNull() for c in columns])
        return F.struct(*[e[c] for c in columns], valid.alias("valid"))

    return reduce(F.transform, [text, numbers, checked], items)


def _once(df: DataFrame, column: str) -> DataFrame:
    """Pass ``column`` through a one-element explode so it is evaluated once."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.array(F.col(column))).alias(column))


def classify(method: Method, responses: DataFrame) -> DataFrame:
    """One row per stored response with its rejection ``reason`` (NULL when it
    is fully usable), a ``usable`` flag for the choice of response, and the
    parsed ``payload``.  Runs as narrow projections: no shuffle.

    Each parse result passes through a one-element ``explode``: a generator
    output is computed once and filters on it cannot be pushed below it, so
    every body is parsed exactly once however often later expressions and
    filters refer to the parsed struct.
    """
    artist = F.col("artist") if method is not CHART else F.lit(None).cast("string")
    base = [
        F.lit(method.name).alias("method"),
        "response_id",
        "stats_date",
        "tag",
        artist.alias("artist"),
        "fetched_at",
        "status",
        (F.col("status").isNull() | F.col("body").isNull()).alias("__no_body"),
    ]
    keep = ["method", "response_id", "stats_date", "tag", "artist", "fetched_at", "status"]
    parsed = _once(responses.select(*base, parse_body(F.col("body")).alias("j")), "j")
    body = F.col("j")
    flags = [
        "__no_body",
        body.isNull().alias("__bad_json"),
        member(body, "$.error").isNotNull().alias("__api_error"),
    ]
    if method.list_member is None:
        root = f"$.{method.root}"
        typed = parsed.select(
            *keep,
            *flags,
            (~is_object(member(body, root))).alias("__no_shape"),
            F.struct(
                text_member(body, f"{root}.name").alias("response_name"),
                digits_to_long(digits_member(body, f"{root}.stats.listeners")).alias("listeners"),
                digits_to_long(digits_member(body, f"{root}.stats.playcount")).alias("playcount"),
            ).alias("payload"),
        )
        value_bad = F.col("payload.listeners").isNull() | F.col("payload.playcount").isNull()
    else:
        items = list_member(body, f"$.{method.root}.{method.list_member}", _ELEMENTS[method.name])
        typed = _once(parsed.select(*keep, *flags, _typed_elements(method, items).alias("payload")), "payload")
        typed = typed.withColumn("__no_shape", F.col("payload").isNull())
        value_bad = F.exists(F.col("payload"), lambda e: ~e["valid"])

    reason = (
        F.when(F.col("__no_body"), F.lit("no_body"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("__bad_json"), F.lit("bad_json"))
        .when(F.col("__api_error"), F.lit("api_error"))
        .when(F.col("__no_shape"), F.lit("bad_shape"))
        .when(value_bad, F.lit("bad_value"))
    )
    out = typed.select(*keep, reason.alias("reason"), "payload")
    if method.list_member is not None:
        usable = F.col("reason").isNull() | (F.col("reason") == "bad_value")
    else:
        usable = F.col("reason").isNull()
    return out.withColumn("usable", usable)


def choose_per_request(method: Method, classified: DataFrame) -> DataFrame:
    """The response each request uses: among usable responses of the same
    request, the latest ``fetched_at``, ties to the larger ``response_id``.

    The usable test sits inside the ordering of a grouped ``max_by`` (NULL
    orderings are skipped), so no filter on parsed values is pushed towards
    the scan, and repeated deliveries and retries collapse map-side.
    """
    order = F.when(F.col("usable"), F.struct("fetched_at", "response_id"))
    return (
        classified.groupBy(*method.request_key)
        .agg(F.max_by(F.struct("response_id", "payload"), order).alias("chosen"))
        .where(F.col("chosen.response_id").isNotNull())
        .select(*method.request_key, "chosen.response_id", "chosen.payload")
    )
