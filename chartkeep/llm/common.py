"""Shared helpers: table reads, the two columns operators need, Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names and with null texts empty,
    so that other columns can neither clash with an operator's own nor be read."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def map_batches(
    df: DataFrame, make: Callable[[], Callable[[dict[str, list]], dict[str, Sequence]]], schema: str
) -> DataFrame:
    """Map Arrow batches through Python without keeping more than one.

    ``make`` runs once per task and returns the function for its batches, so
    tables built there serve the whole task.  That function gets and returns
    columns by name.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            # Small pieces bound the memory that long texts take as Python objects.
            for start in range(0, batch.num_rows, 1000):
                out = step(batch.slice(start, 1000).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def map_columns(
    df: DataFrame, inputs: Sequence[str], make: Callable[[], Callable[..., list]], name: str, kind: str
) -> DataFrame:
    """Add a column (or replace one of that name) worked out in Python from
    the ``inputs``.  The other columns pass through as they are.

    ``make`` runs once per task and returns a function from lists, one for
    each input, to the list of new values.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType, _parse_datatype_string

    new_type = _parse_datatype_string(kind)
    kept = [c for c in df.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                piece = batch.slice(start, 500)
                values = pa.array(step(*[piece.column(c).to_pylist() for c in inputs]), to_arrow_type(new_type))
                yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in kept], values], names=[*kept, name])

    return df.mapInArrow(run, StructType([df.schema[c] for c in kept]).add(name, new_type))


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the ``known`` spans by kind, the SHA-256 of their list, and
    the list of all ``spans``, as text."""
    def listed(column: str):
        one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(column, one), ",")

    def count(kind: str):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, kinds), F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
