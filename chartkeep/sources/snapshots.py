"""Dated CSV snapshots of one tag's chart.

Each run date becomes one CSV file named by the date (``YYYY-MM-DD.csv``),
in UTF-8, with the header
``,name,listeners,playcount,rank,stats_date``.  The first, unnamed column
holds 0-based row positions in rank order.  Values are written unchanged
(white space kept, all-digit names stay strings) and quoted where CSV needs
it (quotes are doubled, line breaks stay inside them), so ``read_snapshot``
returns the rows that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SNAPSHOT_SCHEMA = "_c0 INT, name STRING, listeners BIGINT, playcount BIGINT, rank INT, stats_date DATE"
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
}
# Written empty strings stay empty, so the unnamed first header cell is blank.
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": ""}


def snapshot_rows(staged_artists: DataFrame, tag: str) -> DataFrame:
    """The rows of each date's snapshot of ``tag``: one partition per date
    (at most one chart of rows), numbered in rank order."""
    rows = staged_artists.where(F.col("tag") == tag)
    w = Window.partitionBy("stats_date").orderBy("rank", "name")
    return rows.select(
        (F.row_number().over(w) - 1).cast("int").alias("_c0"),
        "name",
        "listeners",
        "playcount",
        "rank",
        "stats_date",
    )


def write_snapshots(staged_artists: DataFrame, tag: str, out_dir: str) -> list[str]:
    """Write one CSV file per run date under ``out_dir``, named by the date;
    returns the dates written."""
    rows = snapshot_rows(staged_artists, tag)
    # The first column has an empty header; the date is kept as a data column
    # and copied into the partition column that names the folder.
    out = rows.select(
        F.col("_c0").alias(""), "name", "listeners", "playcount", "rank", "stats_date", F.col("stats_date").alias("day")
    )
    (
        out.repartition("day")
        .sortWithinPartitions("day", "")
        .write.mode("overwrite")
        .options(**_WRITE_OPTIONS)
        .partitionBy("day")
        .csv(out_dir)
    )
    return _name_files_by_date(staged_artists.sparkSession, out_dir)


def _name_files_by_date(spark: SparkSession, out_dir: str) -> list[str]:
    """Spark names its part files itself: move each day's single part file
    (written just now) to ``<day>.csv`` and drop the folder it came in."""
    from chartkeep.sources.warehouse import _hadoop_path

    fs, root = _hadoop_path(spark, out_dir)
    days = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("day=")):
            continue
        day = name[len("day="):]
        parts = [f.getPath() for f in fs.listStatus(status.getPath()) if f.getPath().getName().endswith(".csv")]
        for part in parts:
            _replace(spark, part, root.suffix(f"/{day}.csv"))
        fs.delete(status.getPath(), True)
        days.append(day)
    return sorted(days)


def _replace(spark: SparkSession, source, target) -> None:
    """Move a file over an existing one; an error if that fails, as plain
    renames on some file systems only report it."""
    jvm = spark.sparkContext._jvm
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(files.makeQualified(source), files.makeQualified(target), options)


def snapshot_path(out_dir: str, day) -> str:
    return f"{out_dir.rstrip('/')}/{day}.csv"


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Names are never missing in a snapshot, so an empty cell is an empty name."""
    rows = spark.read.schema(SNAPSHOT_SCHEMA).options(**_CSV_OPTIONS, multiLine="true", pathGlobFilter="*.csv").csv(path)
    return rows.withColumn("name", F.coalesce("name", F.lit("")))


def read_snapshot(spark: SparkSession, out_dir: str, day) -> DataFrame:
    return _read(spark, snapshot_path(out_dir, day))


def read_all_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir)


def compare_snapshots(a: DataFrame, b: DataFrame) -> DataFrame:
    """Counter and rank differences (B minus A) of names in both snapshots,
    matched by exact name, never by row position."""
    old = a.select("name", F.col("listeners").alias("l0"), F.col("playcount").alias("p0"), F.col("rank").alias("r0"))
    return b.join(old, "name").select(
        "name",
        (F.col("listeners") - F.col("l0")).cast("long").alias("listeners_diff"),
        (F.col("playcount") - F.col("p0")).cast("long").alias("playcount_diff"),
        (F.col("rank") - F.col("r0")).cast("int").alias("rank_diff"),
    )
