"""Remove byte strings that already occurred earlier in the corpus.

The index is a family of suffix arrays.  A batch of documents gets an array of
its own, which is scanned together with the level of all earlier batches and
merged with it in the same pass.  Batches double in size, so the arrays that
merge are equally large and every suffix is merged a few times at most.

Arrays hold about one suffix in forty: those that start at the least hash of a
window.  The choice depends on the bytes alone, so two equal strings of
``length`` bytes choose equal suffixes, and nothing is missed.  A suffix stands
for the starts of all strings that choose it, a *stretch* of the text:

* a stretch whose bytes all occurred before is removed as it is;
* where only some of a suffix's bytes occurred before, the stretches that share
  it are cut into blocks of a few starts and compared in the same way, and then
  single strings are compared in the blocks that are left.

A passage may stand in a third of all documents.  Each batch of rows therefore
settles what it can by itself, and only its first rows of a key go to the task
that compares them with other batches; the rest is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartkeep.llm.common import id_and_text, map_batches, read_table
from chartkeep.session import scratch_dir

_SEED = 24  # bytes of a suffix that its hash covers
_BLOCK = 1 << 20  # bytes of a text that are hashed at once
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STARTS = 8  # in a block
_SPREAD = 1 << 12  # tasks that the settled rows of one key can go to
_ROW = "suffix long, stretch long, doc_id long, start long, count long, spread int"
_FOUND = ("doc_id", "start", "count", "stretch")


class ByteHashes:
    """Hashes of any substring of one block from two running sums."""

    _letters = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
    _powers = np.cumprod(np.full(_BLOCK + 1, _FACTOR, np.uint64))
    _inverse = np.cumprod(np.full(_BLOCK + 1, pow(_FACTOR, -1, 1 << 64), np.uint64))

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._letters[data] * self._powers[: len(data)], out=self.sums[1:])

    def wide(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self._inverse[start]
        return value ^ (value >> np.uint64(29))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """48 bits, as these are only compared among equal suffixes."""
        return self.wide(start, end) >> np.uint64(16)

    def every(self, length: int) -> np.ndarray:
        value = (self.sums[length:] - self.sums[: len(self.sums) - length]) * self._inverse[: len(self.sums) - length]
        return value ^ (value >> np.uint64(29))


def _blocks(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks that overlap so that each string of ``length`` bytes starts in one."""
    step = _BLOCK - length + 1
    for start in range(0, max(1, len(data) - length + 1), step):
        yield start, data[start : start + _BLOCK]


def stretches(text: bytes, length: int) -> np.ndarray:
    """Rows (suffix hash, stretch hash, start, number of starts, bytes from the
    start to the suffix) of a text."""
    data, out = np.frombuffer(text, np.uint8), [np.zeros((5, 0), np.int64)]
    if len(data) < length:
        return out[0]
    for offset, block in _blocks(data, length):
        hashes = ByteHashes(block)
        seeds = hashes.every(_SEED)
        # The place in the low bits makes the first of equal hashes the least.
        order = (seeds * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(20) << np.uint64(20)
        order |= np.arange(len(order), dtype=np.uint64)
        window, size = length - _SEED + 1, 1
        while size * 2 <= window:
            order = np.minimum(order[: len(order) - size], order[size:])
            size *= 2
        order = np.minimum(order[: len(order) - (window - size)], order[window - size :])
        chosen = (order & np.uint64((1 << 20) - 1)).astype(np.int64)
        start = np.flatnonzero(np.diff(chosen, prepend=-1))
        count = np.diff(start, append=len(chosen))
        whole = hashes.of(start, start + count + length - 1)
        at = chosen[start]
        out.append(np.stack([seeds[at].view(np.int64), whole.view(np.int64), start + offset, count, at - start]))
    return np.concatenate(out, axis=1)


def spread_settled(suffix: np.ndarray, string: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Where each row of a batch is to be compared with those of other batches.

    * 0: in the one place of its suffix.
    * 1 to _SPREAD: the batch has other strings with this suffix.  The least and
      the greatest stay at 0 as a sign of that; the others are dealt by string.
    * above _SPREAD: the batch has the string at an earlier place.
    """
    spread = np.zeros(len(suffix), np.int64)
    if not len(suffix):
        return spread
    order = np.lexsort((start, doc, string, suffix))
    suffix, string, doc, start = suffix[order], string[order], doc[order], start[order]
    place = np.arange(len(order))
    other = np.diff(suffix, prepend=suffix[0] ^ 1) != 0
    least = np.maximum.accumulate(np.where(other, place, 0))
    greatest = np.append(np.flatnonzero(other)[1:], len(order))[np.cumsum(other) - 1] - 1
    first = np.maximum.accumulate(np.where(other | (np.diff(string, prepend=0) != 0), place, 0))
    between = (string != string[least]) & (string != string[greatest])
    again = (doc != doc[first]) | (start != start[first])
    dealt = np.where(between, 1 + string % _SPREAD, 0)
    spread[order] = np.where(again, 1 + _SPREAD + (doc * 31 + start) % _SPREAD, dealt)
    return spread


def suffix_array(docs: DataFrame, length: int) -> DataFrame:
    """The chosen suffixes of documents: suffix, stretch, doc_id, start, count,
    lead (bytes from the start to the suffix) and spread (``spread_settled``)."""

    def make():
        def step(rows: dict[str, list]) -> dict[str, np.ndarray]:
            found = [stretches(t.encode(), length) for t in rows["text"]]
            columns = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
            ids = np.repeat(np.array(rows["doc_id"], np.int64), [f.shape[1] for f in found])
            out = dict(zip(("suffix", "stretch", "start", "count", "lead"), columns)) | {"doc_id": ids}
            return out | {"spread": spread_settled(out["suffix"], out["stretch"], ids, out["start"])}

        return step

    return map_batches(docs, make, f"{_ROW}, lead int")


def merge_scan(level: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch's array into the level of all earlier documents.

    Rows are sorted by suffix, stretch and place.  ``again`` tells whether the
    stretch is known to have occurred before, ``partly`` whether its suffix also
    has others.
    """
    rows = batch if level is None else level.unionByName(batch)
    same = Window.partitionBy("suffix", "spread", "stretch").orderBy("doc_id", "start")
    suffix = Window.partitionBy("suffix", "spread")
    # A sum, as Spark would move a condition on ``spread`` alone below the
    # exchange, and queries with other conditions could not share that.
    settled = (F.col("spread") > _SPREAD).cast("int")
    differ = F.min("stretch").over(suffix) != F.max("stretch").over(suffix)
    return (
        rows.repartition("suffix", "spread")
        .withColumn("again", F.rank().over(same) + settled > 1)
        .withColumn("partly", (F.col("spread") > 0) | differ)
    )


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """Cut the lineage with a table in the shared folder, which is a third of
    the size of a checkpoint."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _blocks_of_starts(docs: DataFrame, places: DataFrame, length: int, size: int) -> DataFrame:
    """The given stretches in blocks of up to ``size`` starts, as rows like those
    of a suffix array.

    Blocks are counted from the suffix, so that equal strings lie in equal
    blocks.  The bytes that all strings of a block share take the suffix's part:
    where these differ, no string can be the same.
    """
    listed = places.groupBy("doc_id").agg(F.collect_set(F.struct("start", "count", "lead")).alias("places"))

    def make():
        def step(rows: dict[str, list]) -> dict[str, np.ndarray]:
            out = [np.zeros((5, 0), np.int64)]
            for doc, text, places in zip(rows["doc_id"], rows["text"], rows["places"]):
                data = np.frombuffer(text.encode(), np.uint8)
                wanted = np.array([(p["start"], p["count"], p["lead"]) for p in places], np.int64)
                for offset, block in _blocks(data, length):
                    inside = (wanted[:, 0] >= offset) & (wanted[:, 0] + wanted[:, 1] + length - 1 <= offset + len(block))
                    start, count, lead = wanted[inside].T
                    start = start - offset
                    nearest = (lead - count + 1) // size
                    n = lead // size - nearest + 1
                    number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(nearest, n)
                    end = np.repeat(start + lead, n) - size * number + 1  # of the block's starts
                    first = np.maximum(np.repeat(start, n), end - size)
                    after = np.minimum(np.repeat(start + count, n), end)
                    hashes = ByteHashes(block)
                    shared = hashes.wide(end - 1, end - size + length).view(np.int64)
                    whole = hashes.of(first, after - 1 + length).view(np.int64)
                    out.append(np.stack([shared, whole, np.full(len(end), doc), first + offset, after - first]))
            suffix, stretch, doc, start, count = np.concatenate(out, axis=1)
            spread = spread_settled(suffix, stretch, doc, start)
            return {"suffix": suffix, "stretch": stretch, "doc_id": doc, "start": start, "count": count, "spread": spread}

        return step

    return map_batches(docs.join(listed, "doc_id"), make, _ROW)


def remove_repeats(docs: DataFrame, length: int = 100, batches: int = 2) -> DataFrame:
    """doc_id, kept (binary, the bytes that remain), n_bytes, n_removed and
    n_spans (runs of removed bytes) of every document.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller id, or before it in the same one.

    A null text counts as empty.  Ids order the documents; a null id comes
    before all others.  Rows that share an id are versions of one document:
    strings at the same place in them are not repeats of each other.
    """
    least = -(1 << 63)
    rows = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(least)))
    # Each batch is as large as all before it.
    shares = [2.0 ** (i - batches + 1) for i in range(batches - 1)]
    bounds = rows.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)), 10_000)).first()[0] if shares else []
    edges = [None, *(bounds or []), None]
    level, again, partly = None, [], []
    for low, high in zip(edges, edges[1:]):
        part = rows
        part = part if low is None else part.where(F.col("doc_id") > low)
        part = part if high is None else part.where(F.col("doc_id") <= high)
        scanned = merge_scan(level, suffix_array(part, length))
        if high is not None:
            scanned = _written(scanned, "suffixes")
            level = scanned.where("not again").drop("again", "partly")
        else:
            scanned = _written(scanned.where("again or partly"), "suffixes")
        again.append(scanned.where("again").select(*_FOUND))
        partly.append(scanned.where("partly and not again").select("doc_id", "start", "count", "lead"))
    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].unionByName(union(frames[1:]))

    # All uses of the texts join on doc_id, so one exchange serves them.
    blocks = merge_scan(None, _blocks_of_starts(rows, union(partly), length, _STARTS))
    mixed = blocks.where("partly and not again").select("doc_id", "start", "count", F.lit(0).alias("lead"))
    strings = merge_scan(None, _blocks_of_starts(rows, mixed, length, 1))
    again += [found.where("again").select(*_FOUND) for found in (blocks, strings)]
    found = union(again).groupBy("doc_id").agg(F.collect_set(F.struct(*_FOUND[1:])).alias("found"))

    def make():
        def step(batch: dict[str, list]) -> dict[str, list]:
            done = [cut(text.encode(), spans or [], length) for text, spans in zip(batch["text"], batch["found"])]
            kept, n_bytes, n_removed, n_spans = zip(*done) if done else ((),) * 4
            ids = [None if i == least else i for i in batch["doc_id"]]
            return {"doc_id": ids, "kept": kept, "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans}

        return step

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return map_batches(rows.join(found, "doc_id", "left"), make, schema)


def cut(text: bytes, found: list[dict], length: int) -> tuple[bytes, int, int, int]:
    """Remove the strings that start at the places found.  Places whose bytes
    differ belong to another version of the document and are left out."""
    data = np.frombuffer(text, np.uint8)
    depth = np.zeros(len(data) + 1, np.int64)
    if found:
        start, count, hashes = np.array([(f["start"], f["count"], f["stretch"]) for f in found], np.int64).T
        end = start + count + length - 1
        for offset, block in _blocks(data, length):
            own = (start >= offset) & (end <= offset + len(block))
            own[own] = ByteHashes(block).of(start[own] - offset, end[own] - offset).view(np.int64) == hashes[own]
            np.add.at(depth, start[own], 1)
            np.add.at(depth, end[own], -1)
    gone = np.cumsum(depth)[:-1] > 0
    return data[~gone].tobytes(), len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())


def unrepeated_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the strings of 100 bytes that occurred before."""
    kept = remove_repeats(read_table(spark, base, "documents"), 100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
