"""Live API health: response counts per run date, method and status.

Two streaming aggregations read the four response tables as one stream:

* every row is counted per (stats_date, method, status);
* rows are first deduplicated per (method, response_id) - state that keeps
  every response id seen, so a copy arriving in a later batch is still
  recognised - and then counted, together with unparsable bodies.

Late rows for earlier dates simply update their groups: no watermark drops
data.  Both queries run in complete mode into snapshot tables written by
``foreachBatch``; progress and state live in checkpoint folders, so a
restart resumes without counting anything twice.  On a large deployment the
deduplication state belongs in the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartkeep.functions.json import is_bad_json
from chartkeep.session import apply_conf, scratch_dir
from chartkeep.sources.raw import RESPONSE_TABLES
from chartkeep.streaming.sources import stream_table


def response_rows(spark: SparkSession, raw_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The response tables as one stream of small rows; each body is reduced
    to an 'unparsable' flag before any state is touched."""
    frames = []
    for method, table in RESPONSE_TABLES.items():
        s = stream_table(spark, raw_dir, table, files_per_trigger)
        bad = is_bad_json(F.col("body"))
        frames.append(
            s.select(F.lit(method).alias("method"), "response_id", "stats_date", "status", bad.alias("bad"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_health_monitor(spark: SparkSession, raw_dir: str, out_dir: str, files_per_trigger: int | None = None) -> None:
    """Process everything available now, then stop (call again to resume)."""
    apply_conf(spark)
    rows = response_rows(spark, raw_dir, files_per_trigger)
    keys = ["stats_date", "method", "status"]
    all_rows = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    distinct = (
        rows.dropDuplicates(["method", "response_id"])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("responses"), F.count(F.when(F.col("bad"), 1)).alias("bad_json"))
    )
    started = []
    for name, agg in (("rows", all_rows), ("distinct", distinct)):
        started.append(
            agg.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .foreachBatch(_snapshot_writer(f"{out_dir}/{name}"))
            .trigger(availableNow=True)
            .start()
        )
    for query in started:
        query.awaitTermination()


def health_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current health table: one row per (stats_date, method, status)."""
    rows = spark.read.parquet(f"{out_dir}/rows")
    distinct = spark.read.parquet(f"{out_dir}/distinct")
    cond = [rows[k].eqNullSafe(distinct[k]) for k in ("stats_date", "method", "status")]
    return rows.join(distinct, cond, "left").select(
        rows["stats_date"],
        rows["method"],
        rows["status"],
        rows["rows"].cast("long").alias("rows"),
        F.coalesce(distinct["responses"], F.lit(0)).cast("long").alias("responses"),
        F.coalesce(distinct["bad_json"], F.lit(0)).cast("long").alias("bad_json"),
    )


def streaming_response_health(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_dir(spark, "health")
    run_health_monitor(spark, raw_dir, out_dir)
    return health_snapshot(spark, out_dir)
