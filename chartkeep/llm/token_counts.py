"""Count the tokens of a byte-level BPE vocabulary without building the tokens.

The pre-tokens of a batch are held as one ragged numpy array of symbols.  In
each round every pre-token merges its lowest-ranked pair, all at the same time,
until none has a pair left; what survives is the token count.
"""

from __future__ import annotations

import json
import os

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartkeep.llm.common import id_and_text, map_batches, read_table

# How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.iinfo(np.int64).max
# Pre-tokens whose counts a task remembers.
_REMEMBERED = 600_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others for the
    letters from U+0100 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TokenCounter:
    """Token counts of texts under one vocabulary file's merges."""

    def __init__(self, spec: dict):
        model, splitter = spec["model"], spec["pre_tokenizer"]
        plain = spec.get("normalizer") is None and splitter == {**splitter, "type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if not plain or model["type"] != "BPE" or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("only plain byte-level BPE vocabularies can be counted")
        added = [t["content"] for t in spec.get("added_tokens", [])]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])):
            raise ValueError("added tokens that strip or need word ends are not supported")
        self.added = "|".join(map(regex.escape, sorted(added, key=len, reverse=True)))
        ids = model["vocab"]
        self.base = np.array([ids[c] for c in _byte_letters()], np.int64)
        self.width = len(ids) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        codes = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        order = np.argsort(codes, kind="stable")
        self.codes, self.ranks = codes[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.known: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "known": {}}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left * self.width + right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.ranks[at], _NONE)

    def merge_counts(self, pieces: list[bytes]) -> np.ndarray:
        """The number of symbols that each non-empty piece ends with."""
        symbols = self.base[np.frombuffer(b"".join(pieces), np.uint8)]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = lengths.copy()
        active = np.arange(len(pieces))
        while len(active):
            starts = np.cumsum(lengths) - lengths
            ranks = np.full(len(symbols), _NONE)
            ranks[:-1] = self._rank(symbols[:-1], symbols[1:])
            ranks[starts + lengths - 1] = _NONE  # no pair reaches into the next piece
            lowest = np.minimum.reduceat(ranks, starts)
            going = lowest != _NONE
            counts[active[~going]] = lengths[~going]
            inside = np.repeat(going, lengths)
            symbols, ranks = symbols[inside], ranks[inside]
            active, lengths, lowest = active[going], lengths[going], lowest[going]
            if not len(active):
                break
            hit = ranks == np.repeat(lowest, lengths)
            # In a run like aaaa the pairs overlap: take every other one from the left.
            place = np.arange(len(hit))
            run = place - np.maximum.accumulate(np.where(hit, -1, place))
            hit &= run % 2 == 1
            symbols[hit] = self.merged[ranks[hit]]
            kept = np.ones(len(hit), bool)
            kept[1:] = ~hit[:-1]
            lengths = np.add.reduceat(kept.astype(np.int64), np.cumsum(lengths) - lengths)
            symbols = symbols[kept]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; an added token's string counts as one."""
        split = regex.compile(_SPLIT).findall
        extra, found = [], []
        for text in texts:
            parts = regex.split(self.added, text) if self.added else [text]
            extra.append(len(parts) - 1)
            found.append([piece for part in parts for piece in split(part)])
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = list(set().union(*found) - self.known.keys())
        if new:
            self.known.update(zip(new, self.merge_counts([p.encode() for p in new]).tolist()))
        return [n + sum(map(self.known.__getitem__, pieces)) for n, pieces in zip(extra, found)]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file in JSON, read by the
    Spark driver.  No special tokens are added, but an added token's string
    inside a text counts as that token.  Null and empty texts have 0 tokens;
    repeated rows and rows without an id are counted like any other.
    """
    with open(vocabulary, encoding="utf-8") as file:
        counter = TokenCounter(json.load(file))
    shared = docs.sparkSession.sparkContext.broadcast(counter)  # as large as the vocabulary

    def make():
        own = shared.value

        def step(rows: dict[str, list]) -> dict[str, list]:
            texts = rows["text"]
            counts = [n for i in range(0, len(texts), 200) for n in own.count(texts[i : i + 200])]
            return {"doc_id": rows["doc_id"], "n_bytes": [len(t.encode()) for t in texts], "n_tokens": counts}

        return step

    return map_batches(id_and_text(docs), make, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed a window of 1024.
    ``folder`` holds the vocabulary files (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
