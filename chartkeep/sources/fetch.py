"""Fetching API responses in parallel, with a capped request rate.

The request table is split into ``partitions`` tasks; each task calls the
caller's fetch function once per request, spacing its calls so that all
tasks together stay under ``max_requests_per_second``.  Every response is
written to storage before anything reads it, because Spark may retry or
recompute a task: the stored table, not the live call, is what later steps
use.  The API key belongs to the fetch function and never enters a table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "response_id LONG, attempt_id LONG, stats_date DATE, method STRING, tag STRING, artist STRING, "
    "request_arg STRING, fetched_at TIMESTAMP, status INT, body STRING"
)
CHART_METHOD = "tag.gettopartists"

# fetch(method, request_arg, tag, query) -> (status or None, body or None),
# where query is the request's query string without the API key.
FetchFn = Callable[[str, str, str, str], tuple]

# Turns planned requests into responses (RESPONSE_SCHEMA).
SendFn = Callable[[DataFrame], DataFrame]


def request_query(method: F.Column, request_arg: F.Column, tag: F.Column) -> F.Column:
    """The query string of one request, without the API key (the fetch
    function appends it): chart requests name the tag, per-artist requests
    the encoded artist argument."""
    return F.when(
        method == F.lit(CHART_METHOD),
        F.format_string("method=%s&tag=%s&format=json", method, request_arg),
    ).otherwise(F.format_string("method=%s&artist=%s&autocorrect=0&format=json", method, request_arg))


def tag_chart_requests(chart_tags: DataFrame, *days) -> DataFrame:
    """One chart request per distinct enabled tag for each of the run dates."""
    dates = F.array(*[F.lit(day).cast("date") for day in days]).cast("array<date>")
    return chart_tags.where(F.col("enabled")).select("tag").distinct().select(
        F.explode(dates).alias("stats_date"),
        F.lit(CHART_METHOD).alias("method"),
        "tag",
        F.lit(None).cast("string").alias("artist"),
        F.col("tag").alias("request_arg"),
    )


def rate_capped(fetch: FetchFn, max_requests_per_second: float = 5.0, partitions: int = 4) -> SendFn:
    """Call ``fetch`` once per request, in ``partitions`` tasks that together
    stay under the given rate."""
    interval = partitions / max_requests_per_second
    columns = [c.split()[0] for c in RESPONSE_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in batches:
            answers = []
            for row in batch.itertuples(index=False):
                wait = last + interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                status, body = fetch(row.method, row.request_arg, row.tag, row.query)
                answers.append((pd.Timestamp.now(tz="UTC").tz_localize(None), status, body))
            got = pd.DataFrame(answers, columns=["fetched_at", "status", "body"], index=batch.index)
            yield pd.concat([batch, got.astype({"status": "Int32"})], axis=1)[columns]

    return lambda requests: requests.repartition(partitions).mapInPandas(run, RESPONSE_SCHEMA)


def store_responses(requests: DataFrame, send: SendFn, out_path: str) -> DataFrame:
    """Send ``requests`` (stats_date, method, artist, request_arg, and where
    known tag and attempt_id) and append the responses to the table at
    ``out_path``; earlier fetches of the same date stay.  A request that is
    made once for all charts has an empty tag.  Returns the whole table."""
    missing = {"tag": F.lit(""), "attempt_id": F.lit(None).cast("long")}
    planned = requests.withColumns({c: v for c, v in missing.items() if c not in requests.columns})
    keys = ["attempt_id", "stats_date", "method", "tag", "artist", "request_arg"]
    planned = planned.select(*keys).distinct().withColumns(
        {
            "response_id": F.xxhash64(F.lit(uuid.uuid4().hex), *keys),
            "query": request_query(F.col("method"), F.col("request_arg"), F.col("tag")),
        }
    )
    send(planned).write.mode("append").partitionBy("method", "stats_date").parquet(out_path)
    return requests.sparkSession.read.schema(RESPONSE_SCHEMA).parquet(out_path)


def fetch_distributed(
    requests: DataFrame,
    fetch: FetchFn,
    out_path: str,
    max_requests_per_second: float = 5.0,
    partitions: int = 4,
) -> DataFrame:
    """Run ``requests`` through ``fetch`` at a capped rate and store every
    response; returns the stored responses."""
    return store_responses(requests, rate_capped(fetch, max_requests_per_second, partitions), out_path)
