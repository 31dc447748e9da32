"""Exact lexical search of all documents for a set of items, by two trees.

Items and documents are vectors over the items' terms: a term's weight, and its
saturated count in the document.  Both sides get a tree whose nodes hold the
largest value of each coordinate below them.  The product of two nodes bounds the
score of every pair below, so a pair of nodes is dropped whole once its bound
is under the weakest of the best scores that its items have so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartkeep.llm.common import id_and_text, read_table

# ASCII letters and digits and everything beyond ASCII belong to terms; the rest
# of ASCII is white space here.  Only ASCII letters are lower-cased.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Coordinates of the items of one block, and of the documents of one tree.
_ITEM_CELLS, _TREE_CELLS = 8_000_000, 4_000_000
_FAN = 8
_LAST = np.iinfo(np.int64).max


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(_LETTERS).split()


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[dict[int, Counter]]:
    """Term counts by item, in blocks of a bounded number of coordinates."""
    rows = id_and_text(items, id_col, text_col).where("doc_id IS NOT NULL").orderBy("doc_id").toLocalIterator()
    block, vocabulary = {}, set()
    for item, same in groupby(rows, key=lambda row: row["doc_id"]):
        block[item] = Counter(term for row in same for term in terms_of(row["text"]))
        vocabulary |= block[item].keys()
        if len(block) * len(vocabulary) > _ITEM_CELLS:
            yield block
            block, vocabulary = {}, set()
    if vocabulary:
        yield block


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The number of documents that hold each term, then the number of documents
    with any term, then the number of all terms."""
    shared, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, counts = shared.value, np.zeros(size + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                held = np.fromiter(filter(lambda at: at is not None, map(places.get, set(terms))), np.int64)
                counts[held] += 1
                counts[size:] += (bool(terms), len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(counts)], names=["term", "n"])

    partial = docs.select("text").mapInArrow(run, "term long, n long")
    total = np.zeros(size + 2, np.int64)
    for row in partial.groupBy("term").agg(F.sum("n").alias("n")).collect():  # bounded by the block's terms
        total[row["term"]] = row["n"]
    return total


def _levels(leaves: np.ndarray, reduce=np.maximum) -> list[np.ndarray]:
    """A tree over the rows, leaves first; a node combines up to _FAN nodes."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(reduce.reduceat(levels[-1], np.arange(0, len(levels[-1]), _FAN), axis=0))
    return levels


def _below(nodes: np.ndarray, size: int) -> np.ndarray:
    """The nodes of the next level, which has ``size`` of them, under these."""
    children = (nodes[:, None] * _FAN + np.arange(_FAN)).ravel()
    return children[children < size]


@dataclass
class Search:
    """The best ``k`` documents so far for each item of a block."""

    vocabulary: dict[bytes, int]
    weights: np.ndarray  # items x terms
    docs: int  # documents with terms
    terms: int  # terms of all documents
    k: int

    def __post_init__(self):
        self.scores = np.zeros((len(self.weights), self.k), np.int64)
        self.ids = np.full((len(self.weights), self.k), _LAST)
        self.items = _levels(self.weights)
        self.rows = max(_FAN, min(1024, _TREE_CELLS // (len(self.vocabulary) + 1)))

    def add(self, ids: np.ndarray, texts: list[str]) -> None:
        """Search these documents, at most ``rows`` of them."""
        width = len(self.vocabulary) + 1  # the last column takes all other terms
        found = [terms_of(text) for text in texts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        places = np.fromiter((at for one in found for at in map(self.vocabulary.get, one, repeat(width - 1))), np.int64, lengths.sum())
        counts = np.bincount(np.repeat(np.arange(len(found)) * width, lengths) + places, minlength=len(found) * width)
        counts = counts.reshape(-1, width)[:, :-1]
        row, term = np.nonzero(counts)
        times = counts[row, term]
        damping = 25 + 75 * lengths * self.docs // max(self.terms, 1)
        values = np.zeros(counts.shape, self.weights.dtype)
        values[row, term] = 1_000_000_000 * times // (1000 * times + 8 * damping[row])
        # Neighbours in the tree should suit the same items.
        groups = self.items[min(1, len(self.items) - 1)]
        order = np.argsort((values @ groups.T).argmax(axis=1), kind="stable")
        self.leaf_ids = ids[order]
        self.tree, self.first_ids = _levels(values[order]), _levels(self.leaf_ids, np.minimum)
        self._set_limits()
        self._descend(len(self.tree) - 1, np.array([0]), len(self.items) - 1, np.array([0]))

    def _set_limits(self) -> None:
        """The weakest kept score under each node of items, and the largest id that holds one."""
        self.weakest = _levels(self.scores[:, -1], np.minimum)
        self.last_ids = _levels(self.ids[:, -1])

    def _descend(self, level: int, nodes: np.ndarray, item_level: int, item_nodes: np.ndarray) -> None:
        items = self.items[item_level]
        bounds = self.tree[level][nodes] @ (items if len(item_nodes) == len(items) else items[item_nodes]).T
        weakest = self.weakest[item_level][item_nodes]
        earlier = self.first_ids[level][nodes][:, None] < self.last_ids[item_level][item_nodes]
        open_pairs = (bounds > weakest) | ((bounds == weakest) & (bounds > 0) & earlier)
        if level == item_level == 0:
            kept = open_pairs.any(axis=0)
            if kept.any():
                self._keep(item_nodes[kept], self.leaf_ids[nodes], bounds[:, kept].T.astype(np.int64))
            return
        next_level, next_items = max(level - 1, 0), max(item_level - 1, 0)
        if level == 0:  # only the items branch further
            parts = [(nodes[open_pairs.any(axis=1)], open_pairs.any(axis=0))]
        else:
            parts = [(_below(nodes[i : i + 1], len(self.tree[next_level])), one) for i, one in enumerate(open_pairs)]
        for below, reached in parts:
            if len(below) and reached.any():
                wanted = item_nodes[reached]
                if item_level:
                    wanted = _below(wanted, len(self.items[next_items]))
                self._descend(next_level, below, next_items, wanted)

    def _keep(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        all_scores = np.hstack([self.scores[items], scores])
        all_ids = np.hstack([self.ids[items], np.where(scores > 0, ids, _LAST)])
        best = np.lexsort((all_ids, -all_scores), axis=-1)[:, : self.k]
        self.scores[items] = np.take_along_axis(all_scores, best, 1)
        self.ids[items] = np.take_along_axis(all_ids, best, 1)
        self._set_limits()


def _search_block(docs: DataFrame, block: dict[int, Counter], k: int) -> DataFrame:
    """Every task's best documents for the items of a block."""
    vocabulary = {term: at for at, term in enumerate(sorted(set().union(*block.values())))}
    *held, n_docs, n_terms = map(int, _count_terms(docs, vocabulary))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held]
    # Items with the same heavy terms stand together in the tree.
    heaviest = {item: sorted(terms, key=lambda t: (-weight[vocabulary[t]], t))[:5] for item, terms in block.items()}
    item_ids = sorted(block, key=lambda item: (heaviest[item], item))
    weights = np.zeros((len(block), len(vocabulary)), np.int64)
    for row, item in enumerate(item_ids):
        for term, times in block[item].items():
            weights[row, vocabulary[term]] = weight[vocabulary[term]] * times
    # A saturated count is below a million.  Doubles multiply faster, and are exact up to 2^53.
    if int(weights.max(axis=0).sum()) * 1_000_000 < 1 << 53:
        weights = weights.astype(np.float64)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, np.array(item_ids)))  # bounded by the block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, item_ids = shared.value
        search = Search(vocabulary, weights, n_docs, n_terms, k)
        for batch in batches:
            for at in range(0, batch.num_rows, search.rows):
                piece = batch.slice(at, search.rows)
                search.add(piece.column("doc_id").to_numpy(), piece.column("text").to_pylist())
        item, place = np.nonzero(search.scores)
        found = [item_ids[item], search.ids[item, place], search.scores[item, place]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents of each item.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII.  A score adds up, over the item's terms with repeats, the term's weight
    (rare terms weigh more) times its count in the document, which saturates
    sooner in short documents.  Equal scores go by ascending doc_id.

    Documents without a score above 0 are not ranked, so null and empty texts and
    items never appear.  Rows without an id are left out and not counted.  Repeated
    documents are ranked each; items that share an id are taken as one text.
    Other columns are not used.  The documents are read twice for each block of
    items, without a shuffle.
    """
    docs = id_and_text(docs).where("doc_id IS NOT NULL")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _item_blocks(items, item_col, item_text):
        found = found.unionByName(_search_block(docs, block, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
