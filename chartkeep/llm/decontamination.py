"""Find documents that contain benchmark items, by greedy string tiling.

A document and an item are compared where they share a run of words (a seed).
The longest common run that overlaps no earlier one is marked again and again.
The share of the item that is marked does not depend on the order of its
parts, so reordered passages are found as well.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartkeep.llm.common import id_and_text, map_batches, map_columns, read_table

# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|(?!\W)[{_UNSPACED}]")
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that powers never vanish


def words(text: str) -> list[str]:
    """Lower-case words, or single characters in scripts without spaces;
    punctuation and spacing do not count."""
    return _WORD.findall(text.lower())


def rolling_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` tokens, each from the one
    before it in principle; here all advance together, one token at a time."""
    n = len(tokens) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for i in range(length):
        value *= _BASE
        value += tokens[i : i + n]
    return value


class TileIndex:
    """Seeds of a bounded block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], seed: int):
        self.seed = seed
        split = [(item, words(text or "")) for item, text in items]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, ws in split for w in ws}), 1)}
        self.items = [(item, np.array([self.vocabulary[w] for w in ws], np.uint64)) for item, ws in split]
        # An item shorter than a seed is one whole seed of its own length.
        by_length: defaultdict[int, list[int]] = defaultdict(list)
        for k, (_, tokens) in enumerate(self.items):
            if len(tokens):
                by_length[min(seed, len(tokens))].append(k)
        self.seeds = {length: self._sorted_seeds(length, owners) for length, owners in by_length.items()}

    def _sorted_seeds(self, length: int, owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words of these items, with item and place."""
        hashes = [rolling_hashes(self.items[k][1], length) for k in owners]
        flat = np.concatenate(hashes)
        owner = np.repeat(owners, [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        order = np.argsort(flat, kind="stable")
        return flat[order], owner[order], place[order]

    def matches(self, text: str) -> list[tuple[int, float, int, int]]:
        """(item id, covered share, tiles, longest tile) of items with a seed in the text."""
        found = words(text)
        tokens = np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.uint64, len(found))
        # Words that no item has are 0: skip the runs that hold one.
        unknown = np.concatenate(([0], np.cumsum(tokens == 0)))
        out = []
        for length, (known, owner, place) in self.seeds.items():
            hashes = rolling_hashes(tokens, length)
            at = np.flatnonzero(unknown[length:] == unknown[: len(hashes)]) if len(hashes) else []
            if not len(at):
                continue
            first, last = (np.searchsorted(known, hashes[at], side) for side in ("left", "right"))
            runs: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
            for i, a, b in zip(at.tolist(), first.tolist(), last.tolist()):
                for hit in range(a, b):
                    runs[int(owner[hit])].append((i, int(place[hit])))
            for k, seeds in runs.items():
                item, own = self.items[k]
                tiles = tile(tokens, own, seeds, length)
                if tiles:
                    out.append((item, sum(tiles) / len(own), len(tiles), max(tiles)))
        return out


def tile(text: np.ndarray, item: np.ndarray, seeds: list[tuple[int, int]], least: int) -> list[int]:
    """Lengths of the tiles that greedy string tiling marks, longest first.

    ``seeds`` are the (text, item) positions whose next ``least`` tokens have
    equal hashes; they are compared token by token here.
    """
    starts = {(i, j) for i, j in seeds if np.array_equal(text[i : i + least], item[j : j + least])}
    heap = []
    for i, j in starts:
        if (i - 1, j - 1) not in starts:
            n = 0
            while (i + n, j + n) in starts:
                n += 1
            heap.append((-(n + least - 1), i, j))
    heapq.heapify(heap)
    in_text, in_item, tiles = set(), set(), []
    while heap:
        length, i, j = heapq.heappop(heap)
        free = [i + n not in in_text and j + n not in in_item for n in range(-length)]
        if all(free):
            in_text.update(range(i, i - length))
            in_item.update(range(j, j - length))
            tiles.append(-length)
            continue
        start = 0
        for n, open_ in enumerate([*free, False]):
            if not open_:
                if n - start >= least:
                    heapq.heappush(heap, (start - n, i + start, j + start))
                start = n + 1
    return tiles


def _indexes(benchmark: DataFrame, seed: int, block_bytes: int) -> Iterator[Broadcast]:
    """The items in blocks of bounded size, each sent to the tasks in turn."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = TileIndex(sorted(((r[0], r[1]) for r in part.collect()), key=str), seed)
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, seed: int = 5, block_bytes: int = 32 << 20
) -> DataFrame:
    """One row for each document and benchmark item that it contains: doc_id,
    item_id, coverage (share of the item's words in tiles), tiles, longest_tile.

    A match needs ``coverage`` of the item in common runs of ``seed`` words or
    more.  Items go to the tasks in blocks of about ``block_bytes`` of text;
    a larger benchmark takes more passes over the documents.

    Null and empty texts match nothing.  An item with fewer words than a seed
    must occur as a whole.  Repeated documents and rows without an id are matched
    like any other; repeated items count once.  Empty tables give no rows.
    """
    rows, out = id_and_text(docs), None
    for shared in _indexes(benchmark, seed, block_bytes):

        def make(shared=shared):
            own = shared.value

            def step(batch: dict[str, list]) -> dict[str, list]:
                found = [
                    (doc, *match)
                    for doc, text in zip(batch["doc_id"], batch["text"])
                    for match in own.matches(text)
                    if match[1] >= coverage
                ]
                names = ("doc_id", "item_id", "coverage", "tiles", "longest_tile")
                return dict(zip(names, zip(*found))) if found else {name: [] for name in names}

            return step

        found = map_batches(rows, make, "doc_id long, item_id long, coverage double, tiles int, longest_tile int")
        out = found if out is None else out.unionByName(found)
    return out


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, seed: int = 5, block_bytes: int = 32 << 20
) -> DataFrame:
    """The documents that contain no benchmark item (see ``contaminated``),
    with all their columns."""
    name = "leaks" + "_" * len(max(docs.columns, key=len))  # a name that no column has
    for shared in _indexes(benchmark, seed, block_bytes):

        def make(shared=shared):
            return lambda texts: [any(m[1] >= coverage for m in shared.value.matches(t or "")) for t in texts]

        docs = map_columns(docs, ["text"], make, name, "boolean").where(~F.col(name)).drop(name)
    return docs


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain at least 80 % of a benchmark item."""
    return contaminated(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
