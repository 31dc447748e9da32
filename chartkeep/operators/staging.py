"""Chart rows and the three daily staging tables.

Plan shape for every staging table:

1. scan the response table (pruned to the needed columns) and keep final
   attempts with a broadcast semi join to the run calendar (one row per day);
2. parse and classify in the same stage (``responses.classify``);
3. choose one response per request with a map-side combined ``max_by``;
4. join to the chart rows on (stats_date, tag, artist) - keys that are unique
   per request, so the skewed artist (on nearly every chart) is spread over
   one key per tag and day;
5. for lists, explode the chosen list and deduplicate per
   (stats_date, artist, name) with a map-side combined ``max`` of a struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartkeep import schemas
from chartkeep.functions.text import tag_label, truncate_track_name
from chartkeep.operators.calendar import final_responses
from chartkeep.operators.responses import ALBUMS, ARTIST, CHART, METHODS, TRACKS, choose_per_request, classify


def classified_final(method: str, responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """Classified responses of final attempts, one method.  Responses that are
    classified already stay as they are."""
    if "payload" in responses.columns:
        return responses
    cols = ["response_id", "attempt_id", "stats_date", "tag", "fetched_at", "status", "body"]
    if method != "chart":
        cols.insert(4, "artist")
    return classify(METHODS[method], final_responses(responses.select(*cols), calendar))


def extract_tag_charts(chart_responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per position of each tag's chart on each run date.

    rank is the 1-based position in the list; elements without a name are
    skipped but keep their position.
    """
    chosen = choose_per_request(CHART, classified_final("chart", chart_responses, calendar))
    rows = chosen.select("stats_date", "tag", F.posexplode("payload").alias("pos", "e"))
    return rows.where(F.col("e.valid")).select(
        "stats_date",
        "tag",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.name").alias("name"),
        F.col("e.url").alias("url"),
        F.col("e.mbid").alias("mbid"),
    )


def _chart_keys(chart: DataFrame) -> DataFrame:
    return chart.select("stats_date", "tag", F.col("name").alias("artist")).distinct()


def chosen_for_chart_rows(method: str, responses: DataFrame, chart: DataFrame, calendar: DataFrame) -> DataFrame:
    """Chosen per-artist responses of requests that belong to a chart row."""
    chosen = choose_per_request(METHODS[method], classified_final(method, responses, calendar))
    return chosen.join(_chart_keys(chart), ["stats_date", "tag", "artist"], "left_semi")


def used_artist_info(artist_responses: DataFrame, chart: DataFrame, calendar: DataFrame) -> DataFrame:
    """The artist-info responses staging uses: chosen per request and
    belonging to a chart row."""
    return chosen_for_chart_rows("artist", artist_responses, chart, calendar)


def stage_artists(artist_responses: DataFrame, chart: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per artist on a tag's chart with a usable artist-info response.  A
    name that is listed twice keeps its best rank."""
    chosen = choose_per_request(ARTIST, classified_final("artist", artist_responses, calendar))
    listed = chart.groupBy("stats_date", "tag", "name").agg(F.min("rank").alias("rank"))
    joined = listed.join(
        chosen.withColumnRenamed("artist", "name"), ["stats_date", "tag", "name"], "inner"
    )
    return joined.select(
        "name",
        tag_label(F.col("tag")).alias("tag"),
        F.col("payload.listeners").alias("listeners"),
        F.col("payload.playcount").alias("playcount"),
        F.col("rank").cast("int").alias("rank"),
        "stats_date",
    )


def track_candidates(track_responses: DataFrame, chart: DataFrame, calendar: DataFrame) -> DataFrame:
    """Accepted track elements before deduplication, with raw and truncated
    names (used by staging and by the truncation report)."""
    chosen = chosen_for_chart_rows("tracks", track_responses, chart, calendar)
    elements = chosen.select("stats_date", "artist", F.explode("payload").alias("e")).where(F.col("e.valid"))
    return elements.select(
        "stats_date",
        "artist",
        F.col("e.name").alias("raw_name"),
        truncate_track_name(F.col("e.name")).alias("name"),
        F.col("e.playcount").alias("playcount"),
        F.col("e.listeners").alias("listeners"),
        F.col("e.rank").alias("rank"),
    )


def stage_tracks(track_responses: DataFrame, chart: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per (stats_date, artist, truncated name): the highest
    playcount, then the highest listeners, then the lowest rank."""
    cands = track_candidates(track_responses, chart, calendar)
    best = cands.groupBy("stats_date", "artist", "name").agg(
        F.max(F.struct("playcount", "listeners", (-F.col("rank")).alias("neg_rank"))).alias("b")
    )
    return best.select(
        "name",
        F.col("b.playcount").alias("playcount"),
        F.col("b.listeners").alias("listeners"),
        (-F.col("b.neg_rank")).cast("int").alias("rank"),
        "stats_date",
        "artist",
    )


def stage_albums(album_responses: DataFrame, chart: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per (stats_date, artist, album name), the highest playcount;
    names are kept exactly, at any length."""
    chosen = chosen_for_chart_rows("albums", album_responses, chart, calendar)
    elements = chosen.select("stats_date", "artist", F.explode("payload").alias("e")).where(F.col("e.valid"))
    best = elements.groupBy("stats_date", "artist", F.col("e.name").alias("name")).agg(
        F.max("e.playcount").alias("playcount")
    )
    return best.select("name", "playcount", "stats_date", "artist")


def quarantine(
    chart_responses: DataFrame,
    artist_responses: DataFrame,
    track_responses: DataFrame,
    album_responses: DataFrame,
    chart: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Every unusable (or partly usable) response of the final attempts, once
    per (method, response_id), with its first failing reason and whether
    staging uses another response for the same request.

    Each body is parsed once: the response a request uses is found with a
    window over the request's responses (small columns only, no payload),
    next to the classification itself.
    """
    keys = _chart_keys(chart).withColumn("__charted", F.lit(True))
    frames = []
    for method, responses in (
        ("chart", chart_responses),
        ("artist", artist_responses),
        ("tracks", track_responses),
        ("albums", album_responses),
    ):
        m = METHODS[method]
        classified = classified_final(method, responses, calendar).select(
            "stats_date", "tag", "artist", "response_id", "fetched_at", "status", "reason", "usable"
        )
        w = Window.partitionBy(*m.request_key)
        used = F.max_by(
            F.when(F.col("usable"), F.col("response_id")), F.when(F.col("usable"), F.struct("fetched_at", "response_id"))
        ).over(w)
        bad = (
            classified.withColumn("used_id", used)
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["response_id"])
        )
        if method == "chart":
            charted = F.lit(True)
        else:
            bad = bad.join(keys, ["stats_date", "tag", "artist"], "left")
            charted = F.coalesce(F.col("__charted"), F.lit(False))
        frames.append(
            bad.select(
                F.lit(method).alias("method"),
                "response_id",
                "stats_date",
                "tag",
                "artist",
                "status",
                "reason",
                (charted & F.col("used_id").isNotNull() & (F.col("used_id") != F.col("response_id"))).alias(
                    "superseded"
                ),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select([f.name for f in schemas.QUARANTINE.fields])


__all__ = [
    "ALBUMS",
    "ARTIST",
    "CHART",
    "TRACKS",
    "extract_tag_charts",
    "quarantine",
    "stage_albums",
    "stage_artists",
    "stage_tracks",
    "track_candidates",
]
