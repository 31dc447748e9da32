"""Loading the artist dimension from response streams, whole run dates at a
time and in date order.

Each micro-batch of chart and artist-info responses is first landed (one
folder per batch, overwritten if the batch is replayed, so landing is
idempotent).  Then every complete run date from the earliest date the batch
touched onwards is re-staged and re-versioned in order with the daily step,
each day reading the dimension the earlier days wrote.  Rows arriving late
for a date, including a rerun attempt, therefore replace that date's input
and recompute it and every later date.  A run date counts as complete once
its final attempt has ended.  State lives only in the written tables and the
stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartkeep.operators import dims as dimops
from chartkeep.operators.calendar import run_calendar
from chartkeep.plans import jobs
from chartkeep.plans.warehouse import Warehouse
from chartkeep.session import apply_conf, scratch_dir
from chartkeep.sources import warehouse as store
from chartkeep.sources.raw import read_raw
from chartkeep.streaming.sources import stream_table

STREAMED = ("chart_responses", "artist_responses")


def _landing(out_dir: str, table: str) -> str:
    return f"{out_dir}/landing/{table}"


def complete_run_dates(run_attempts: DataFrame) -> list:
    """Run dates whose final (successful) attempt has ended, in order."""
    cal = run_calendar(run_attempts)
    ended = run_attempts.where(F.col("ended_at").isNotNull()).select(F.col("attempt_id").alias("final_attempt_id"))
    return [r[0] for r in cal.join(ended, "final_attempt_id", "left_semi").orderBy("run_date").select("run_date").collect()]


def load_pending(spark: SparkSession, raw_dir: str, out_dir: str, touched=None) -> None:
    """Recompute, in order, every complete run date from the earliest one that
    ``touched`` reaches or that has not been loaded yet.  A date whose attempt
    ended after its responses arrived is thus loaded by the next call."""
    complete = complete_run_dates(read_raw(spark, raw_dir, "run_attempts"))
    loaded = jobs.completed(spark, out_dir, "stream")
    waiting = [d for d in complete if str(d) not in loaded or (touched is not None and d >= touched)]
    if not waiting or not all(store.path_exists(spark, _landing(out_dir, t)) for t in STREAMED):
        return
    days = [d for d in complete if d >= waiting[0]]
    wh = Warehouse(spark, raw_dir, {t: _landing(out_dir, t) for t in STREAMED})
    staged = wh.staged_artists.where(F.col("stats_date") >= F.lit(days[0]).cast("date"))
    store.write_partitions(staged, f"{out_dir}/staging_artists_daily", "stats_date", days=[str(d) for d in days])
    for day in days:
        day_rows = jobs.read_stored(spark, out_dir, "staging_artists_daily").where(
            F.col("stats_date") == F.lit(day).cast("date")
        )
        jobs.dim_step(spark, out_dir, "dim_artists", dimops.observed_artists(day_rows), day, allow_empty=True)
        if str(day) not in loaded:
            jobs.mark_completed(spark, out_dir, "stream", str(day))


def process_batch(spark: SparkSession, raw_dir: str, out_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Land one micro-batch, then recompute every complete run date from the
    earliest date it touched."""
    touched = batch.agg(F.min("stats_date")).first()[0]
    if touched is None:
        return
    for table in STREAMED:
        rows = batch.where(F.col("__table") == table).drop("__table")
        if table == "chart_responses":
            rows = rows.drop("artist", "request_arg")
        rows.write.mode("overwrite").parquet(f"{_landing(out_dir, table)}/batch={batch_id}")

    load_pending(spark, raw_dir, out_dir, touched)


def run_stream(spark: SparkSession, raw_dir: str, out_dir: str, files_per_trigger: int | None = None) -> None:
    """Process all responses available now, then stop; call again to resume
    from the checkpoint."""
    apply_conf(spark)
    cols = ["response_id", "attempt_id", "stats_date", "tag", "artist", "request_arg", "fetched_at", "status", "body"]
    frames = []
    for table in STREAMED:
        s = stream_table(spark, raw_dir, table, files_per_trigger)
        sel = [F.col(c) if c in s.columns else F.lit(None).cast("string").alias(c) for c in cols]
        frames.append(s.select(*sel, F.lit(table).alias("__table")))
    stream = frames[0].unionByName(frames[1])
    query = (
        stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/daily_load")
        .foreachBatch(lambda df, batch_id: process_batch(spark, raw_dir, out_dir, df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    load_pending(spark, raw_dir, out_dir)


def streaming_daily_load(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_dir(spark, "stream-load")
    run_stream(spark, raw_dir, out_dir)
    return jobs.read_dimension(spark, out_dir, "dim_artists")
