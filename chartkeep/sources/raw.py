"""Raw input tables: run attempts, chart tags and the four response tables.

Each table is Parquet at ``<base>/<name>.parquet`` (a file or a folder of
files).  Reads use the declared schemas, so only the columns a plan needs are
scanned and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartkeep import schemas

# The four response tables and the method name each one stands for.
RESPONSE_TABLES = {
    "chart": "chart_responses",
    "artist": "artist_responses",
    "tracks": "track_responses",
    "albums": "album_responses",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(table_path(base, name))


class RawTables:
    """The raw tables under one base folder; ``paths`` may place single
    tables elsewhere (for example responses landed by a stream)."""

    def __init__(self, spark: SparkSession, base: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.base = base
        self.paths = dict(paths or {})

    def table(self, name: str) -> DataFrame:
        if name in self.paths:
            return self.spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(self.paths[name])
        return read_raw(self.spark, self.base, name)

    @property
    def run_attempts(self) -> DataFrame:
        return self.table("run_attempts")

    @property
    def chart_tags(self) -> DataFrame:
        return self.table("chart_tags")

    @property
    def chart_responses(self) -> DataFrame:
        return self.table("chart_responses")

    @property
    def artist_responses(self) -> DataFrame:
        return self.table("artist_responses")

    @property
    def track_responses(self) -> DataFrame:
        return self.table("track_responses")

    @property
    def album_responses(self) -> DataFrame:
        return self.table("album_responses")

    def responses(self, method: str) -> DataFrame:
        return self.table(RESPONSE_TABLES[method])
