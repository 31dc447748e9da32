"""Exact top-k inner products over a bit-sliced index.

The index holds blocks of rows.  Each bit of each quantised component is a
bitmap over the block's rows.  A query's scores come from adding the bitmaps
of its components with bitwise adders, for all rows at once, which gives the
scores as bitmaps too.  The top rows are read off from the highest bit down,
and rows that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartkeep.llm.common import read_table

# A block has at most this many rows, and fewer if the vectors are long.
_BLOCK_ROWS = 1 << 16
_BLOCK_VALUES = 1 << 22
# Every batch of queries needs a copy of every block, so batches grow with the
# table: they stay small only as long as there are few pairs of block and batch.
_SMALL_BATCH, _LARGE_BATCH = 256, 4096
_FEW_PAIRS = 64
# No product of two vectors exceeds the largest squared length, which must stay
# below this for scores to fit in 64 bits; half the range is left for rounding.
_LONGEST = 2.0**62


def quantise(embedding: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null for a vector that is null,
    empty, or has a null or non-finite component."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Far outside of 64 bits, the value only has to stay too large.
    bounded = lambda x: F.greatest(F.lit(-(2.0**62)), F.least(F.lit(2.0**62), x * scale))
    whole = F.transform(values, lambda x: F.floor(bounded(x)).cast("long"))
    return F.when(finite & (F.size(values) > 0), whole)


def _bitmap(rows: np.ndarray) -> np.ndarray:
    """Booleans as 64-bit words, row i at bit i % 64 of word i // 64."""
    padded = np.zeros(-(-len(rows) // 64) * 64, bool)
    padded[: len(rows)] = rows
    return np.packbits(padded, bitorder="little").view("<u8")


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def slice_block(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """Bitmaps of a block whose rows are in id order: ``slices[d][b]`` is bit b
    of component d less its minimum ``low[d]``."""
    low, slices = vectors.min(axis=0).astype(np.int64), []
    for d, least in enumerate(low):
        above = vectors[:, d].astype(np.int64) - least
        slices.append([_bitmap(above >> b & 1 == 1) for b in range(int(above.max()).bit_length())])
    return {"ids": ids, "low": low, "slices": slices}


def pack(table: pa.Table) -> pa.Table:
    """One row for each group, so that the next step gets it in one piece.  The
    components take the fewest bytes that hold them all."""
    order = np.argsort(table["id"].to_numpy(), kind="stable")
    flat = table["v"].combine_chunks().flatten().to_numpy().reshape(len(order), -1)
    low, high = flat.min(), flat.max()
    kind = next(t for t in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return pa.table({
        "width": pa.array([flat.shape[1]], pa.int32()),
        "part": table["part"].slice(0, 1).cast(pa.int32()),
        "ids": pa.array([table["id"].to_numpy()[order].tobytes()], pa.binary()),
        "flat": pa.array([flat.astype(kind)[order].tobytes()], pa.binary()),
    })


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a packed group."""
    ids, flat = np.frombuffer(table["ids"][0].as_py(), "<i8"), table["flat"][0].as_py()
    size = len(flat) // (len(ids) * table["width"][0].as_py())
    return ids, np.frombuffer(flat, f"<i{size}").reshape(len(ids), -1)


def grid(rows: int, asking: int, width: int) -> tuple[int, int]:
    """Into how many blocks the rows are put, and into how many batches the queries."""
    blocks = max(1, -(-rows // max(1, min(_BLOCK_ROWS, _BLOCK_VALUES // max(1, width)))))
    small, large = -(-asking // _SMALL_BATCH), -(-asking // _LARGE_BATCH)
    return blocks, max(1, large, min(small, _FEW_PAIRS // blocks))


def _sum_slices(block: dict, query: np.ndarray) -> list[np.ndarray]:
    """The bitmaps, lowest bit first, of each row's score less a constant.

    A negative factor -f adds f times the complement of the component, which
    differs from the wanted product by the same amount in every row.
    """
    columns: defaultdict[int, list[np.ndarray]] = defaultdict(list)
    for factor, slices in zip(query.tolist(), block["slices"]):
        own = [~s for s in slices] if factor < 0 else slices
        for bit in range(abs(factor).bit_length()):
            if abs(factor) >> bit & 1:
                for b, bitmap in enumerate(own):
                    columns[bit + b].append(bitmap)
    sums, weight = [], 0
    while weight <= max(columns, default=-1):
        column = columns[weight]
        while len(column) > 1:
            a, b = column.pop(), column.pop()
            either, carry = a ^ b, a & b
            if column:
                c = column.pop()
                carry |= either & c
                either ^= c
            column.insert(0, either)
            columns[weight + 1].append(carry)
        sums.append(column[0] if column else np.zeros(-(-len(block["ids"]) // 64), "<u8"))
        weight += 1
    return sums


def top_rows(block: dict, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
    """Positions of the block's k best rows for a query, other than its own."""
    tied = _bitmap(block["ids"] != query_id)
    sure = np.zeros_like(tied)
    for bitmap in reversed(_sum_slices(block, query)):
        high = tied & bitmap
        n = int(np.bitwise_count(sure | high).sum())
        if n > k:
            tied = high
        else:
            sure |= high
            tied = tied & ~bitmap
            if n == k:
                return _rows(sure)
    # Equal scores: rows are in id order, so the first ones win.
    missing = k - int(np.bitwise_count(sure).sum())
    return np.concatenate([_rows(sure), _rows(tied)[:missing]])


def top_k(vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` highest integer inner products
    of every row that ``queries`` selects, against all rows but its own.

    Ties go to the smaller id, and a query with fewer than k candidates gets
    them all.  Rows without an id and unusable vectors (see ``quantise``) take
    no part.  Only vectors of equal length are compared.  Rows that repeat id
    and vector count once.  Other columns are ignored.  Vectors so long that a
    score might not fit in 64 bits raise an error.
    """
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), quantise(F.col(vector_col)).alias("v"), queries.alias("asks"))
        .where("id is not null and v is not null")
        .distinct()
    )
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n_rows, n_asking, width, longest = rows.agg(
        F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("v")), F.max(length)
    ).first()
    if n_rows and longest >= _LONGEST:
        raise OverflowError("scores of these vectors may not fit in 64 bits")
    blocks, parts = grid(n_rows, n_asking, width or 0)
    asking = rows.where("asks")

    def group(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")

    packed = "width int, part int, ids binary, flat binary"
    width = F.size("v").alias("width")
    index = rows.select("id", "v", width, group(blocks).alias("part")).groupBy("width", "part").applyInArrow(pack, packed)
    asked = asking.select("id", "v", width, group(parts).alias("part")).groupBy("width", "part").applyInArrow(pack, packed)
    # Every batch of queries meets every block: each pair is a group of two rows.
    left = index.select("width", "ids", "flat", F.col("part").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("batch"))
    right = asked.select("width", "ids", "flat", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.col("part").alias("batch"))

    def search(blocks_side: pa.Table, queries_side: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if blocks_side.num_rows and queries_side.num_rows:
            ids, values = unpack(blocks_side)
            block = slice_block(ids, values)
            query_ids, queries = unpack(queries_side)
            for query_id, query in zip(query_ids, queries.astype(np.int64)):
                best = top_rows(block, query_id, query, k)
                found.append((np.full(len(best), query_id), ids[best], values[best].astype(np.int64) @ query))
        columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else [()] * 3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    # The pairs are small but take long, so they are dealt out by number, not by size.
    pair, tasks = ["width", "block", "batch"], 2 * blocks * parts
    best = (
        left.repartition(tasks, *pair).groupBy(*pair)
        .cogroup(right.repartition(tasks, *pair).groupBy(*pair))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20."""
    return top_k(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, 20)
