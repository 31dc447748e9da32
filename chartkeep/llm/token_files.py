"""Token ids of documents in Parquet files made for selective reads.

The files hold the documents in the order of their ids.  Token ids are a list
column with dictionary encoding, and the narrow columns are delta encoded.  Row
groups are bounded and pages have an index, so a range of documents costs a few
pages, and sizes and positions are read without any token.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartkeep.llm.common import id_and_text, read_table
from chartkeep.session import scratch_dir

# Format 2 delta-encodes whole numbers that have no dictionary.
_LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 128 << 10,
    "parquet.page.row.count.limit": 1000,
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_file": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}
_STORED = "file int, doc_id long, start_in_file long, n_tokens int, ids array<int>"
# Bytes of words and their ids that a worker process remembers, and of text that it encodes at a time.
_REMEMBERED = 40 << 20
_AT_ONCE = 6 << 20
# Letters and marks between which words are cut.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
_MARKS = "!#$%&*,.:;?"


def _as_lists(encoded: Iterable[list[int]]) -> pa.LargeListArray:
    ids, ends = array("i"), [0]
    for one in encoded:
        ids.extend(one)
        ends.append(len(ids))
    return pa.LargeListArray.from_arrays(ends, np.array(ids, np.int32))


def _joined(lists: pa.LargeListArray, groups: pa.Array) -> pa.LargeListArray:
    """Consecutive lists made into one for each group, given the groups' offsets."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(groups), lists.values)


class WordEncoder:
    """Token ids of texts.

    Where the vocabulary drops white space and parts marks from letters, no token
    reaches from a word to the next, or from a word's last letter to the marks after
    it.  Arrow then finds the different words of many texts, and each goes through the
    library once and is remembered while it is in use.  Words of letters alone skip
    the library's search for places to cut, as they have none.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.words, self.ids = pa.array([], pa.string()), _as_lists([])
        self.used = np.array([], np.int64)  # the call that last met each word
        self.calls = 0
        self.by_word = self._is_by_word()

    def _is_by_word(self) -> bool:
        added = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        if self.tokenizer.pre_tokenizer is None or any(c.isspace() or c in _MARKS for c in added):
            return False
        # How the model writes each letter, for example in lower case.
        self.forms = {ord(c): "".join(self._parts(c)) for c in _LETTERS}
        marks = [*_MARKS, _MARKS]
        text = " \t\n\r\v\f".join(["", *(_LETTERS + some for some in marks), ""])
        apart = self._parts(text) == [part for some in marks for part in (_LETTERS.translate(self.forms), some)]
        return apart and [*self._encode_letters([_LETTERS])] == [self._encode(_LETTERS)]

    def _parts(self, text: str) -> list[str]:
        """The parts of a text that the model encodes one by one."""
        normalizer = self.tokenizer.normalizer
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_letters(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of words of ``_LETTERS`` alone."""
        for tokens in map(self.tokenizer.model.tokenize, " ".join(words).translate(self.forms).split(" ")):
            yield [token.id for token in tokens]

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Ids of different words.  Those not known are learned."""
        at = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(at < 0)
        plain = pc.match_substring_regex(words.take(pa.array(new)), f"^[{_LETTERS}]+$").to_numpy(zero_copy_only=False)
        for some, encode in (new[plain], self._encode_letters), (new[~plain], lambda others: map(self._encode, others)):
            if len(some):
                at[some] = len(self.words) + np.arange(len(some))
                added = words.take(pa.array(some))
                self.words = pa.concat_arrays([self.words, added])
                self.ids = pa.concat_arrays([self.ids, _as_lists(encode(added.to_numpy(zero_copy_only=False).tolist()))])
        self.calls += 1
        self.used = np.append(self.used, np.zeros(len(new), np.int64))
        self.used[at] = self.calls
        found = self.ids.take(pa.array(at))
        self._forget()
        return found

    def _forget(self) -> None:
        """When the known words take too much memory, keep the half last met."""
        if self.words.nbytes + self.ids.nbytes + self.used.nbytes > _REMEMBERED:
            latest = np.argsort(-self.used, kind="stable")
            sizes = 20 + pc.binary_length(self.words).to_numpy() + 4 * self.ids.value_lengths().to_numpy()
            kept = latest[np.cumsum(sizes[latest]) <= _REMEMBERED // 2]
            self.words, self.ids, self.used = self.words.take(pa.array(kept)), self.ids.take(pa.array(kept)), self.used[kept]

    def encode(self, texts: pa.StringArray) -> pa.LargeListArray:
        """The ids of each text."""
        if not self.by_word:
            return _as_lists(map(self._encode, texts.to_pylist()))
        # Both splits cut at ASCII white space alone, which every such vocabulary drops.
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(words.dictionary, f"([{_LETTERS}])([{_MARKS}]+)$", r"\1 \2"))
        coded = parts.flatten().dictionary_encode()
        found = _joined(self._look_up(coded.dictionary).take(coded.indices), parts.offsets)
        return _joined(found.take(words.indices), split.offsets)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder a worker process, so that its tasks share the known words."""
    return WordEncoder(vocabulary)


def write_token_ids(docs: DataFrame, vocabulary: str, path: str, end_id: int | None = None) -> None:
    """Encode the whole texts and write them to a new folder ``path``.

    ``vocabulary`` is the path of a JSON file of the tokenizers library, read by
    the Spark driver.  ``end_id`` is appended to every document.  A null text
    counts as empty.  Rows without an id come first; repeated rows are stored
    like any other.  Other columns are not stored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary
    order = ["doc_id", F.xxhash64("text")]
    ordered = id_and_text(docs).repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            passed = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()) // _AT_ONCE
            starts = np.flatnonzero(np.diff(passed, prepend=-1)).tolist()
            for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
                piece = batch.slice(start, stop - start)
                found = encoder.encode(piece.column("text").cast(pa.string()))
                ids, sizes = found.flatten().to_numpy(), found.value_lengths().to_numpy()
                if end_id is not None:
                    ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                ends = np.cumsum([0, *sizes])
                columns = [
                    pa.array(np.full(len(sizes), part, np.int32)),
                    piece.column("doc_id"),
                    pa.array(total + ends[:-1]),
                    pa.array(sizes.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                ]
                total += int(ends[-1])
                yield pa.RecordBatch.from_arrays(columns, names=["file", "doc_id", "start_in_file", "n_tokens", "ids"])

    ordered.mapInArrow(run, _STORED).write.options(**_LAYOUT).parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of the stored documents.

    ``start`` counts the token ids of all documents before this one.  Files know
    only the starts within them; one number a file gives the rest.  Columns left
    out are not read, and filters on ``doc_id`` skip files, row groups and pages.
    """
    stored = spark.read.schema(_STORED).parquet(path)
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    # One row a file, so this small table goes through one task and is broadcast.
    before = files.select("file", F.expr("sum(size) OVER (ORDER BY file) - size").alias("before"))
    placed = stored.join(F.broadcast(before), "file")
    return placed.select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


def token_checksums(stored: DataFrame) -> DataFrame:
    """The documents with ``ids_crc32`` in place of ``ids``: the unsigned CRC-32
    of the ids as little-endian 32-bit numbers."""
    kept = [c for c in stored.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"])

    return stored.mapInArrow(run, stored.select(kept).schema.add("ids_crc32", "long"))


def stored_documents(spark: SparkSession, base: str, folder: str | None = None, path: str | None = None) -> DataFrame:
    """Write the token ids of all documents, each closed by id 2, and read back
    their positions, sizes and checksums.

    ``folder`` holds the vocabulary files (default: TOKENIZER_DIR), and ``path``
    is the new folder for the token files (default: one in the shared checkpoint folder).
    """
    path = path or scratch_dir(spark, "token-ids")
    vocabulary = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_ids(read_table(spark, base, "documents"), vocabulary, path, end_id=2)
    sums = token_checksums(read_token_ids(spark, path))
    return sums.withColumn("n_tokens", F.col("n_tokens").cast("long"))
