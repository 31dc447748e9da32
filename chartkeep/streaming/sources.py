"""Reading raw tables as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartkeep import schemas
from chartkeep.sources.raw import table_path
from chartkeep.sources.warehouse import _hadoop_path


def stream_table(spark: SparkSession, base: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream of its files.  A table stored as a folder is
    streamed as is; a table stored as a single file is streamed from its
    parent folder through a file-name filter."""
    path = table_path(base, name)
    fs, p = _hadoop_path(spark, path)
    reader = spark.readStream.schema(schemas.RAW_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
