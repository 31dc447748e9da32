"""Declared schemas of every table the warehouse reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The open end of a validity interval.
OPEN_END = "9999-12-31"

# ---------------------------------------------------------------- raw inputs

RUN_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)

CHART_TAGS = T.StructType(
    [
        T.StructField("tag_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("added_on", T.DateType()),
    ]
)

CHART_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("attempt_id", T.LongType()),
        T.StructField("stats_date", T.DateType()),
        T.StructField("tag", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ARTIST_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("attempt_id", T.LongType()),
        T.StructField("stats_date", T.DateType()),
        T.StructField("tag", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("request_arg", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The three per-artist response tables share one layout.
TRACK_RESPONSES = ARTIST_RESPONSES
ALBUM_RESPONSES = ARTIST_RESPONSES

RAW_SCHEMAS = {
    "run_attempts": RUN_ATTEMPTS,
    "chart_tags": CHART_TAGS,
    "chart_responses": CHART_RESPONSES,
    "artist_responses": ARTIST_RESPONSES,
    "track_responses": TRACK_RESPONSES,
    "album_responses": ALBUM_RESPONSES,
}

# ------------------------------------------------------------ derived tables

RUN_CALENDAR = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("final_attempt_id", T.LongType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("run_seq", T.IntegerType()),
        T.StructField("late", T.BooleanType()),
    ]
)

CHART = T.StructType(
    [
        T.StructField("stats_date", T.DateType()),
        T.StructField("tag", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("mbid", T.StringType()),
    ]
)

STAGING_ARTISTS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("listeners", T.LongType()),
        T.StructField("playcount", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("stats_date", T.DateType()),
    ]
)

STAGING_TRACKS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("playcount", T.LongType()),
        T.StructField("listeners", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("stats_date", T.DateType()),
        T.StructField("artist", T.StringType()),
    ]
)

STAGING_ALBUMS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("playcount", T.LongType()),
        T.StructField("stats_date", T.DateType()),
        T.StructField("artist", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("method", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("stats_date", T.DateType()),
        T.StructField("tag", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("superseded", T.BooleanType()),
    ]
)

DIM_ARTISTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_tag", T.StringType()),
        T.StructField("max_rank", T.IntegerType()),
        T.StructField("current_rank", T.IntegerType()),
        T.StructField("listeners", T.LongType()),
        T.StructField("new_listeners", T.LongType()),
        T.StructField("playcount", T.LongType()),
        T.StructField("new_plays", T.LongType()),
        T.StructField("consecutive_times_in_top_50", T.IntegerType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("expiration_date", T.DateType()),
        T.StructField("last_known", T.StringType()),
    ]
)

DIM_TRACKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("max_rank", T.IntegerType()),
        T.StructField("current_rank", T.IntegerType()),
        T.StructField("listeners", T.LongType()),
        T.StructField("new_listeners", T.LongType()),
        T.StructField("playcount", T.LongType()),
        T.StructField("new_plays", T.LongType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("expiration_date", T.DateType()),
        T.StructField("last_known", T.StringType()),
    ]
)

DIM_ALBUMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("playcount", T.LongType()),
        T.StructField("new_plays", T.LongType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("expiration_date", T.DateType()),
        T.StructField("last_known", T.StringType()),
    ]
)

DIM_TAGS = T.StructType(
    [
        T.StructField("tag_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("artists", T.LongType()),
        T.StructField("total_plays", T.LongType()),
        T.StructField("mean_listeners", T.DoubleType()),
        T.StructField("top_artist", T.StringType()),
        T.StructField("top_track", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("expiration_date", T.DateType()),
        T.StructField("last_known", T.StringType()),
    ]
)

FACT_TRACKS = T.StructType(
    [
        T.StructField("stats_date", T.DateType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("playcount", T.LongType()),
        T.StructField("listeners", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

FACT_ALBUMS = T.StructType(
    [
        T.StructField("stats_date", T.DateType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("playcount", T.LongType()),
    ]
)

FACT_ARTISTS = T.StructType(
    [
        T.StructField("stats_date", T.DateType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist_tag", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("listeners", T.LongType()),
        T.StructField("playcount", T.LongType()),
    ]
)

# Columns a dimension stores; the closing columns are derived on read.
CLOSING_COLUMNS = ("expiration_date", "last_known")


def stored_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if f.name not in CLOSING_COLUMNS]


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
