"""API health and request planning over the raw response tables.

These reports read every stored response, so they keep bodies out of
shuffles: a body is reduced to a flag or a hash in the scan stage, before
any grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartkeep.functions.json import is_bad_json
from chartkeep.functions.text import form_url_encode
from chartkeep.operators.calendar import final_responses

# Every column counts, nulls and microseconds included.
_EXACT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# API methods of the per-artist requests planned for each chart name.
REQUEST_METHODS = ["artist.getinfo", "artist.gettoptracks", "artist.gettopalbums"]


def response_status_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct responses and distinct unparsable responses per
    (stats_date, method, status) over every attempt."""
    frames = []
    for method, df in tables.items():
        parsed = df.select("stats_date", "status", "response_id", is_bad_json(F.col("body")).alias("bad"))
        frames.append(parsed.select(F.lit(method).alias("method"), "*"))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.groupBy("stats_date", "method", "status").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("response_id").cast("long").alias("responses"),
        F.countDistinct(F.when(F.col("bad"), F.col("response_id"))).cast("long").alias("bad_json"),
    )


def duplicate_delivery_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Responses delivered in two or more rows, and whether all copies are
    identical (NULLs equal).  Each row is reduced to a SHA-256 of all its
    columns in the scan stage, so bodies are never shuffled."""
    frames = []
    for method, df in tables.items():
        cols = df.columns
        digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), _EXACT), 256)
        frames.append(
            df.select(F.lit(method).alias("method"), "response_id", "stats_date", digest.alias("h"))
        )
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return (
        rows.groupBy("method", "response_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.min("stats_date").alias("stats_date"),
            (F.min("h") == F.max("h")).alias("identical"),
        )
        .where(F.col("copies") >= 2)
        .select("method", "response_id", "stats_date", "copies", "identical")
    )


def late_responses(tables: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Per (stats_date, method) with late responses: responses of the final
    attempt fetched on a later UTC day than the run date (repeated
    deliveries counted once)."""
    frames = []
    for method, df in tables.items():
        finals = final_responses(df.select("response_id", "attempt_id", "stats_date", "fetched_at"), calendar)
        frames.append(finals.select(F.lit(method).alias("method"), "response_id", "stats_date", "fetched_at"))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    once = rows.dropDuplicates(["method", "response_id"])
    days_late = F.datediff(F.to_date("fetched_at"), F.col("stats_date"))
    return (
        once.groupBy("stats_date", "method")
        .agg(
            F.count(F.when(days_late > 0, 1)).cast("long").alias("late"),
            F.count(F.lit(1)).cast("long").alias("total"),
            F.max(days_late).cast("int").alias("max_days_late"),
        )
        .where(F.col("late") > 0)
    )


def artist_name_mismatches(used_artist_info: DataFrame) -> DataFrame:
    """Artist-info responses used by staging whose returned name is not the
    chart name: equal after lower-casing (case only) or after trimming and
    collapsing white space (space only)."""
    chart_name = F.col("artist")
    got = F.col("payload.response_name")

    def squash(c):
        return F.trim(F.regexp_replace(c, r"\s+", " "))

    return used_artist_info.where(~chart_name.eqNullSafe(got)).select(
        "stats_date",
        "tag",
        chart_name.alias("chart_name"),
        got.alias("response_name"),
        F.coalesce(F.lower(chart_name) == F.lower(got), F.lit(False)).alias("case_only"),
        F.coalesce(squash(chart_name) == squash(got), F.lit(False)).alias("space_only"),
    )


def plan_api_requests(chart: DataFrame) -> DataFrame:
    """Three requests per distinct chart name and date, with the encoded
    argument and the number of chart rows that name has that day.  The API
    key is added by the fetch function and never enters a table."""
    names = chart.groupBy("stats_date", F.col("name").alias("artist")).agg(
        F.count(F.lit(1)).cast("long").alias("n_chart_rows")
    )
    methods = F.array(*[F.lit(m) for m in REQUEST_METHODS])
    return names.select(
        "stats_date",
        F.explode(methods).alias("method"),
        "artist",
        form_url_encode(F.col("artist")).alias("request_arg"),
        "n_chart_rows",
    )
