"""Assign documents to shards by jump consistent hashing.

The shard follows from the document id and the number of shards alone, with no
ring or lookup table.  Appending a shard moves only the rows that the new
shard takes, an equal part from each of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartkeep.llm.common import id_and_text, read_table

# Walks rarely take more than ln(shards) + a few jumps; longer ones go on in a
# second stage that is evaluated only for them.
_FIRST_JUMPS = 48


def _walk(key: Column, shards: int, first: int, last: int, start: Column) -> Column:
    """Jump from bucket to bucket until the next one lies past the last shard.

    ``at`` is the bucket reached, ``ahead`` the next one.  Each jump draws from
    a hash of the key and the jump's number, in place of a seeded generator.
    """

    def jump(state: Column, i: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, i), 33) + F.lit(1)
        ahead = F.floor((state["ahead"] + 1) * (F.lit(2.0**31) / draw)).cast("long")
        moved = F.struct(state["ahead"].alias("at"), ahead.alias("ahead"))
        return F.when(state["ahead"] < shards, moved).otherwise(state)

    return F.aggregate(F.sequence(F.lit(first), F.lit(last)), start, jump)


def jump_hash(key: Column, shards: int) -> Column:
    """Struct ``at`` (the shard for ``shards`` shards) and ``ahead`` (the shard
    count beyond which the key moves next, and the shard it then moves to)."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("ahead"))
    state = _walk(key, shards, 1, min(shards, _FIRST_JUMPS), start)
    if shards > _FIRST_JUMPS:
        state = F.when(state["ahead"] >= shards, state).otherwise(
            _walk(key, shards, _FIRST_JUMPS + 1, shards, state)
        )
    return state


def assign_shards(docs: DataFrame, shards: int, buckets: int = 256) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes plus 16 of framing),
    text_crc32, shard, slot and grown_shard (the shard if one more is added).

    Slots number each shard's rows from 0 without gaps.  They run over
    ``buckets`` hash buckets of the shard, so no task sorts a whole shard.

    A null text counts as empty.  Rows without an id are dealt by a hash of
    their text.  Rows that repeat an id share its shard and get slots of their
    own.  An empty table gives no rows; other columns are ignored.
    """
    rows = id_and_text(docs)
    key = F.coalesce("doc_id", F.xxhash64("text"))
    placed = rows.select(
        "doc_id",
        "text",
        jump_hash(key, shards).alias("jump"),
        F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(buckets)).cast("int").alias("bucket"),
    ).select("doc_id", "text", "jump", F.col("jump.at").cast("int").alias("shard"), "bucket")
    sizes = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards * buckets rows, whatever the size of the input.
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    measured = placed.select(
        "doc_id",
        (F.octet_length("text") + 16).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        "shard",
        "bucket",
        F.when(F.col("jump.ahead") == shards, F.lit(shards)).otherwise(F.col("shard")).alias("grown_shard"),
    )
    order = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (
        measured.withColumn("place", F.row_number().over(order) - 1)
        .join(F.broadcast(offsets), ["shard", "bucket"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("place")).cast("long").alias("slot"),
            F.col("grown_shard").cast("int").alias("grown_shard"),
        )
    )


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents over 40 shards, with the shard each takes among 41."""
    placed = assign_shards(read_table(spark, base, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
