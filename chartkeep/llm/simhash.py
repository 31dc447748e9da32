"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles.  Each table of the index keeps about half of the fingerprint's
bits.  The masks are chosen so that any set of up to ``max_bits`` differing
bits is left out of at least one table: pairs within the radius always meet.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartkeep.llm.common import id_and_text, map_batches, map_columns, read_table
from chartkeep.llm.components import connected_components
from chartkeep.session import checkpoint_root

_BITS = 64
_SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    of fewer words than a shingle counts as one shingle.
    """
    # On bytes, lower() and split() treat ASCII alone.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle, len(words))
    last = ends[span - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), last)], dtype="<u8")
    ones = np.zeros(_BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        rows = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    majority = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of every whole text."""

    def make():
        return lambda rows: {
            "doc_id": rows["doc_id"],
            "fingerprint": [fingerprint(t, shingle) for t in rows["text"]],
        }

    return map_batches(id_and_text(docs), make, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks such that any ``max_bits`` positions are all unset in one.

    Every position gets a non-zero vector of max_bits + 1 bits, and every
    non-zero vector a gives a mask of the positions whose vector has an odd
    overlap with a.  Fewer vectors than dimensions always leave an a that is
    orthogonal to all of them.
    """
    size = (1 << (max_bits + 1)) - 1
    vectors = [1 + i % size for i in range(_BITS)]
    return [
        sum(1 << i for i, v in enumerate(vectors) if (a & v).bit_count() % 2) for a in range(1, size + 1)
    ]


def link_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``fingerprint`` values
    at most ``max_bits`` apart.

    Values that share a table's bucket are not paired with each other.  Each
    names the points within half the radius of it, inside the bucket; values
    that name the same point are linked through one of them.  So a bucket of n
    values makes rows in proportion to n, however large it is.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = covering_masks(max_bits)
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(_signed(m)).alias("mask")) for t, m in enumerate(masks)])
    keyed = distinct.select("fingerprint", F.explode(tables).alias("table")).select(
        "fingerprint", "table.t", F.col("fingerprint").bitwiseAND(F.col("table.mask")).alias("bucket")
    )
    shared = keyed.groupBy("t", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = keyed.join(shared, ["t", "bucket"], "left_semi")

    def flips(mask: int):
        free = [1 << i for i in range(_BITS) if not mask >> i & 1]
        for n in range(far + 1):
            for chosen in combinations(free, n):
                yield n <= near, _signed(sum(chosen))

    spark = distinct.sparkSession
    points = spark.createDataFrame(
        [(t, inner, flip) for t, m in enumerate(masks) for inner, flip in flips(m)], "t int, inner boolean, flip long"
    )
    named = members.join(F.broadcast(points), "t").select(
        "t", "fingerprint", "inner", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
    # A point has as many values around it as there are flips, at most.
    met = named.groupBy("t", "point").agg(
        F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("near")
    )
    return (
        met.where("a is not null and size(near) > 1")
        .select("a", F.explode("near").alias("b"))
        .where("a <> b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and component_id is the smallest id that links lead to.  Equal
    fingerprints are folded to one before any search.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other.  Repeated rows come back as often as they came.  A row without an
    id gets its group's component_id, which is null if no member has an id.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(link_fingerprints(distinct, max_bits))
    joined = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with one of each near-duplicate group left, the one with
    the smallest id, and with all their columns.

    Of rows that repeat both id and fingerprint, one stays.  Rows without an id
    go if their group has a row with one.
    """
    name = "fingerprint" + "_" * len(max(docs.columns, key=len))  # a name that no column has
    found = near_duplicates(docs, shingle, max_bits).withColumnRenamed("fingerprint", name)
    counted = found.groupBy("doc_id", name).agg(F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias("n")).checkpoint()
    gone = counted.where("component_id is not null and not doc_id <=> component_id")
    repeated = counted.where("n > 1").select("doc_id", name)

    def make():
        return lambda texts: [fingerprint(text or "", shingle) for text in texts]

    marked = map_columns(docs, ["text"], make, name, "long")

    def match(other: DataFrame):
        return marked["doc_id"].eqNullSafe(other["doc_id"]) & (marked[name] == other[name])

    kept = marked.join(gone, match(gone), "left_anti")
    if not repeated.isEmpty():
        once = kept.join(repeated, match(repeated), "left_semi").dropDuplicates(["doc_id", name])
        kept = kept.join(repeated, match(repeated), "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    found = near_duplicates(read_table(spark, base, "documents"), 3, 2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
