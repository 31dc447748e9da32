"""Keep a copy of the dimensions up to date from their change feed.

Layout of a copy (Parquet):

    dim_artists/ dim_tracks/ dim_albums/    all columns of the dimension
        part=closed-<date>                  versions that ended on that run date
        part=open-0, part=open-1            versions still open, in one of two places
    _applied/                               run dates applied, in order

A closed version never changes again.  The open ones are written anew to the place
that is not in use, and the step that records the run date makes it the valid one.
A stop before that leaves the copy as it was, and the repeat replaces what was
half written, so no change is lost or applied twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartkeep.operators.scd2 import DimSpec
from chartkeep.plans.jobs import DIMS
from chartkeep.sources import warehouse as store

_APPLIED = "step int, run_date date"


def _applied(spark: SparkSession, copy_dir: str) -> tuple[int, dt.date]:
    """The number of the last finished step and the run date it reached."""
    steps = store.read_table(spark, f"{copy_dir}/_applied", T._parse_datatype_string(_APPLIED))
    last = steps.agg(F.max(F.struct("step", "run_date")).alias("last")).first()["last"]
    return (0, dt.date.min) if last is None else tuple(last)


def _stored(spark: SparkSession, copy_dir: str, table: str) -> DataFrame:
    schema = T.StructType([*DIMS[table].schema.fields, T.StructField("part", T.StringType())])
    return store.read_table(spark, f"{copy_dir}/{table}", schema)


def _open_part(step: int) -> str:
    return f"open-{step % 2}"


def read_copy(spark: SparkSession, copy_dir: str, table: str) -> DataFrame:
    """A dimension as of the last run date applied to the copy."""
    step, reached = _applied(spark, copy_dir)
    valid = (F.col("part") == _open_part(step)) | F.col("part").between("closed-", f"closed-{reached}")
    return _stored(spark, copy_dir, table).where(valid).drop("part")


def apply_feed(spark: SparkSession, feed_dir: str, copy_dir: str, until: dt.date | None = None) -> None:
    """Bring the copy to run date ``until`` (default: the last one in the feed).

    ``feed_dir`` holds what ``jobs.write_change_feed`` stored.  All run dates that
    the copy lacks are applied in one pass; those it has are skipped.
    """
    step, reached = _applied(spark, copy_dir)
    days = [
        day
        for day in store.partition_days(spark, f"{feed_dir}/inserted_artists", "run_date")
        if day > reached and (until is None or day <= until)
    ]
    if not days:
        return
    pending = F.col("run_date").isin(days)
    ends = T._parse_datatype_string("dimension string, id long, expiration_date date, last_known string, run_date date")
    closed = store.read_table(spark, f"{feed_dir}/closed", ends).where(pending)
    for table, spec in DIMS.items():
        schema = T.StructType([*spec.schema.fields, T.StructField("run_date", T.DateType())])
        new = store.read_table(spark, f"{feed_dir}/inserted_{spec.name}", schema).where(pending).drop("run_date")
        before = _stored(spark, copy_dir, table).where(F.col("part") == _open_part(step)).drop("part")
        closes = closed.where(F.col("dimension") == spec.name).select("id", F.struct("expiration_date", "last_known").alias("end"))

        def latest(column: str) -> Column:
            return F.coalesce(F.col("end")[column], F.col(column))

        rows = before.unionByName(new).join(closes, "id", "left")
        rows = rows.withColumns({
            "expiration_date": latest("expiration_date"),
            "last_known": latest("last_known"),
            "part": F.when(F.col("end").isNull(), _open_part(step + 1)).otherwise(F.concat(F.lit("closed-"), F.col("end.expiration_date"))),
        })
        parts = [_open_part(step + 1), *[f"closed-{day}" for day in days]]
        store.write_partitions(rows.select(*spec.columns, "part"), f"{copy_dir}/{table}", "part", days=parts)
    done = spark.createDataFrame([(step + 1, days[-1])], _APPLIED)
    done.coalesce(1).write.mode("append").parquet(f"{copy_dir}/_applied")


def copied_versions(spark: SparkSession, copy_dir: str) -> DataFrame:
    """All versions of the copy, with the run date that last changed each."""

    def one(table: str, spec: DimSpec) -> DataFrame:
        changed = F.when(F.col("last_known") == "Yes", F.col("effective_date")).otherwise(F.col("expiration_date"))
        return read_copy(spark, copy_dir, table).select(
            F.lit(spec.name).alias("dimension"), "id", F.col(spec.entity_id).alias("entity_id"),
            F.col(spec.entity_id.replace("_id", "_name")).alias("name"), "playcount", "new_plays",
            "effective_date", "expiration_date", "last_known", changed.alias("changed_on"),
        )

    return reduce(DataFrame.unionByName, [one(*item) for item in DIMS.items()])
