"""The daily flow from requests to staging: charts first, then the artists on
them.  Every response is stored before it is parsed.

Layout under the output folder:

    responses/             method=.../stats_date=...   (appended to)
    chart/                 stats_date=...
    staging_artists_daily/ staging_tracks_daily/ staging_albums_daily/
    quarantine/            stats_date=...
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartkeep import schemas
from chartkeep.functions.text import tag_label
from chartkeep.operators import staging
from chartkeep.operators.monitoring import REQUEST_METHODS, plan_api_requests
from chartkeep.sources import warehouse as store
from chartkeep.sources.fetch import CHART_METHOD, SendFn, store_responses, tag_chart_requests


def fetch_to_staging(chart_tags: DataFrame, calendar: DataFrame, send: SendFn, out_dir: str) -> DataFrame:
    """Fetch and stage the run dates of ``calendar``.

    An artist is asked for once a day, however many charts list the name.
    Returns one row per chart row with the artist's counters (null without a
    usable answer) and the number and plays of its staged tracks and albums.
    """
    spark, root = chart_tags.sparkSession, out_dir.rstrip("/")
    attempts = F.broadcast(calendar.select(F.col("run_date").alias("stats_date"), F.col("final_attempt_id").alias("attempt_id")))
    days = [r[0] for r in calendar.select("run_date").collect()]

    def fetch(requests: DataFrame) -> DataFrame:
        return store_responses(requests.join(attempts, "stats_date"), send, f"{root}/responses")

    def stage(rows: DataFrame, name: str, schema) -> DataFrame:
        store.write_partitions(rows.select(*schema.names), f"{root}/{name}", "stats_date", days=days)
        return store.read_table(spark, f"{root}/{name}", schema)

    stored = fetch(tag_chart_requests(chart_tags, *days))
    charts = stored.where(F.col("method") == CHART_METHOD)
    chart = staging.extract_tag_charts(charts, calendar)
    chart = stage(chart, "chart", chart.schema)
    stored = fetch(plan_api_requests(chart))
    info, tracks, albums = (stored.where(F.col("method") == m) for m in REQUEST_METHODS)

    # Answers stand for all charts of a day, which have the empty tag.
    names = chart.select("stats_date", F.lit("").alias("tag"), "name", F.lit(0).alias("rank")).distinct()
    counters = staging.stage_artists(info, names, calendar).select("stats_date", "name", "listeners", "playcount")
    artists = chart.join(counters, ["stats_date", "name"]).withColumn("tag", tag_label(F.col("tag")))
    artists = stage(artists, "staging_artists_daily", schemas.STAGING_ARTISTS)
    tracks_staged = stage(staging.stage_tracks(tracks, names, calendar), "staging_tracks_daily", schemas.STAGING_TRACKS)
    albums_staged = stage(staging.stage_albums(albums, names, calendar), "staging_albums_daily", schemas.STAGING_ALBUMS)
    stage(staging.quarantine(charts, info, tracks, albums, names, calendar), "quarantine", schemas.QUARANTINE)

    def totals(rows: DataFrame, kind: str) -> DataFrame:
        return rows.groupBy("stats_date", F.col("artist").alias("name")).agg(
            F.count(F.lit(1)).alias(f"{kind}s"), F.sum("playcount").alias(f"{kind}_plays")
        )

    key = ["stats_date", "name"]
    counts = ["tracks", "track_plays", "albums", "album_plays"]
    out = chart.join(artists.select(*key, "listeners", "playcount").distinct(), key, "left")
    out = out.join(totals(tracks_staged, "track"), key, "left").join(totals(albums_staged, "album"), key, "left")
    return out.fillna(0, counts).select("stats_date", "tag", "rank", "name", "listeners", "playcount", *counts)
