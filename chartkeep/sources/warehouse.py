"""Warehouse tables on Parquet, partitioned by day.

Writes replace only the partitions present in the written frame (dynamic
partition overwrite), so a rerun of one day repairs that day and leaves the
others alone.  Dimensions store their versions without the closing columns;
``expiration_date`` and ``last_known`` are derived on read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table exists once its folder exists (it may hold no partition yet)."""
    return path_exists(spark, path)


def create_table(spark: SparkSession, path: str) -> None:
    """Create an empty table folder; reading it gives the declared schema."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a warehouse table with its declared schema; an absent or empty
    table reads as an empty frame."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select([f.name for f in schema.fields])


def partition_days(spark: SparkSession, path: str, partition_col: str) -> list[dt.date]:
    """The days that have a partition, empty ones included, in order."""
    fs, root = _hadoop_path(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    prefix = f"{partition_col}="
    return sorted(dt.date.fromisoformat(n.removeprefix(prefix)) for n in names if n.startswith(prefix))


def _day_files(spark: SparkSession, path: str, partition_col: str, days: list) -> dict[str, set[str]]:
    fs, root = _hadoop_path(spark, path)
    folders = {str(day): root.suffix(f"/{partition_col}={day}") for day in days}
    return {
        day: {f.getPath().getName() for f in fs.listStatus(folder)} if fs.exists(folder) else set()
        for day, folder in folders.items()
    }


def write_partitions(
    df: DataFrame, path: str, partition_col: str, days: list | None = None, in_order: bool = False
) -> None:
    """Replace the day partitions present in ``df`` (dynamic overwrite).

    Rows are rebalanced by day first, so a day gets a few files and not one
    from every task.  ``in_order`` says that the rows lie in the order of their
    days, as numbered versions do: then each task has few days as it is.

    ``days`` lists the days this write is responsible for.  Dynamic overwrite
    leaves a day with no rows untouched, so each such day, known by its
    unchanged files, is overwritten with an empty partition: a rerun of a day
    that became empty leaves it empty.
    """
    spark = df.sparkSession
    before = _day_files(spark, path, partition_col, days or [])
    (
        (df if in_order else df.hint("rebalance", partition_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    after = _day_files(spark, path, partition_col, days or [])
    empty = df.drop(partition_col).limit(0)
    for day, files in after.items():
        if files == before[day]:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={day}")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append rows to a relational table over JDBC, matching columns by name
    (the frame's column names are the insert columns)."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)
