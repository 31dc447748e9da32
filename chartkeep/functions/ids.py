"""Dense surrogate ids without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id`` leaves gaps.  Here rows are range
partitioned and sorted by the ordering columns, each row gets its position
inside its partition, the partition sizes (one small row per partition) give
running offsets, and id = start + offset + position.

The numbered rows are checkpointed to the shared checkpoint folder before the
partition sizes are counted.  Range bounds are sampled, so the ranged layout
must be materialised once and reused by both the counting and the numbering;
a reliable checkpoint survives executor loss and cannot be dropped from a
cache while the result is still in use.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartkeep.session import checkpoint_root

_PID = "__pid"
_POS = "__pos"


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in the order of
    ``order_by`` (which must be unique per row to be reproducible).

    ``start`` may be a literal or a one-row column expression resolved from a
    one-row DataFrame joined beforehand (see ``ids_after``).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Without a fixed number, Spark merges neighbouring small partitions.
    ranged = df.repartitionByRange(*([] if partitions is None else [max(1, partitions)]), *order_cols)
    ranged = ranged.sortWithinPartitions(*order_cols)
    # monotonically_increasing_id() is (partition index << 33) + position.
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_POS),
    ).checkpoint(eager=True)
    # One row per partition: the sizes are bounded by the partition count, so
    # the running offsets are computed on the Spark driver and come back as one
    # constant array.
    sizes = dict(r[:2] for r in numbered.groupBy(_PID).agg(F.count(F.lit(1))).collect())
    before = accumulate((sizes.get(pid, 0) for pid in range(max(sizes, default=0))), initial=0)
    offset = F.get(F.split(F.lit(",".join(map(str, before))), ",").cast("array<long>"), F.col(_PID))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(id_col, (start_col + offset + F.col(_POS)).cast("long")).drop(_PID, _POS)


def max_or(df: DataFrame, column: str, default: int) -> int:
    """Largest value of a column, or ``default`` for an empty frame (one small
    aggregate; a pruned scan of one column)."""
    row = df.agg(F.max(column).alias("m")).first()
    return default if row is None or row["m"] is None else int(row["m"])
