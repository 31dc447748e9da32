"""Score texts for toxicity with a linear-chain conditional random field.

Labels are known for documents only, so tokens are labelled first: a word of a
toxic document counts as toxic if it, or its beginning, is much more common in
toxic documents than in clean ones.  A two-state chain is fitted to these
tokens.  Forward-backward marginals then give each word's probability of being
part of a toxic span, and their sum gives the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartkeep.llm.common import id_and_text, map_batches, map_columns, read_table
from chartkeep.session import checkpoint_root

_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6)
# Words fall into levels by the log of how much more common they are in toxic
# documents.  Level 0 is neutral; from _TOXIC_LEVEL on, a toxic document's word
# is labelled toxic.
_LEVELS = (1.5, 2.5, 3.5, 4.5)
_TOXIC_LEVEL = 2
_REACH = 7
_REMEMBERED = 400_000


def _signs(word: str) -> set[str]:
    """What a word is known by: itself and, marked by a star, its beginnings."""
    return {word, *(word[:n] + "*" for n in _PREFIXES if len(word) > n)}


class _Levels(dict):
    """Each word's level, worked out when first asked for."""

    def __init__(self, lexicon: dict[str, int]):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = level = max(self.lexicon.get(s, 0) for s in _signs(word))
        return level


def word_levels(lexicon: dict[str, int]):
    levels = _Levels(lexicon)
    return lambda text: np.fromiter(map(levels.__getitem__, _WORD.findall(text.lower())), np.int8)


class Chain:
    """Two states, clean and toxic: a score per word level for the toxic state
    and a score per pair of neighbouring states."""

    def __init__(self, emit: np.ndarray, move: np.ndarray):
        self.emit, self.move = emit, move
        step = np.exp(move)
        self.step = step
        self.weight = np.stack([np.ones_like(emit), np.exp(emit)], axis=1)
        self.neutral = step * self.weight[0]
        self.power = lru_cache(maxsize=4096)(self._power)

    def __reduce__(self):
        return Chain, (self.emit, self.move)

    def _power(self, n: int) -> np.ndarray:
        """What n neutral words in a row do to the states, up to a factor."""
        scaled = self.neutral / np.linalg.eigvals(self.neutral).real.max()
        return np.linalg.matrix_power(scaled, n)

    def marginals(self, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are not neutral and their probabilities
        of the toxic state.  Runs of neutral words are crossed in one step, so
        the result is that of a pass over every word."""
        at = np.flatnonzero(levels)
        if not len(at):
            return at, np.zeros(0)
        gaps = np.diff(at, prepend=-1, append=len(levels)) - 1
        weights = self.weight[levels[at]]
        forward, state = [], self.weight[0] if gaps[0] else np.ones(2)
        for i, gap in enumerate(gaps[:-1].tolist()):
            if i or gap:  # the text's first word has no neighbour before it
                state = state @ self.power(gap - (i == 0)) @ self.step
            state = state * weights[i]
            state = state / state.sum()
            forward.append(state)
        backward, state = [], self.power(int(gaps[-1])) @ np.ones(2)
        for i in range(len(at) - 1, -1, -1):
            backward.append(state)
            state = self.power(int(gaps[i])) @ (self.step @ (weights[i] * state))
            state = state / state.sum()
        both = np.array(forward) * np.array(backward[::-1])
        return at, both[:, 1] / both.sum(axis=1)


def fit_chain(levels: np.ndarray, labels: np.ndarray, steps: int = 250) -> Chain:
    """Fit a chain to windows of equal length (one row each) by ascending the
    regularised conditional likelihood."""
    n, length = levels.shape
    kinds = len(_LEVELS) + 1
    seen = np.bincount(levels.ravel(), labels.ravel(), kinds)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    values, speed, size = np.zeros(kinds + 4), np.zeros(kinds + 4), np.zeros(kinds + 4)
    for t in range(1, steps + 1):
        emit, move = values[:kinds], values[kinds:].reshape(2, 2)
        weight = np.stack([np.ones((n, length)), np.exp(emit)[levels]], axis=2)
        step = np.exp(move)
        forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
        forward[0] = weight[:, 0]
        for i in range(1, length):
            forward[i] = (forward[i - 1] @ step) * weight[:, i]
            forward[i] /= forward[i].sum(axis=1, keepdims=True)
        for i in range(length - 2, -1, -1):
            backward[i] = (backward[i + 1] * weight[:, i + 1]) @ step.T
            backward[i] /= backward[i].sum(axis=1, keepdims=True)
        both = forward * backward
        toxic = (both[..., 1] / both.sum(axis=2)).T
        expected = np.zeros((2, 2))
        for i in range(length - 1):
            joint = forward[i][:, :, None] * step * (weight[:, i + 1] * backward[i + 1])[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        slope = np.concatenate([seen - np.bincount(levels.ravel(), toxic.ravel(), kinds), (pairs - expected).ravel()])
        slope = slope / n - 0.002 * values
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values = values + 0.1 * (speed / (1 - 0.9**t)) / (np.sqrt(size / (1 - 0.99**t)) + 1e-8)
    return Chain(values[:kinds], values[kinds:].reshape(2, 2))


def _summary(toxic: np.ndarray) -> list[float]:
    """A document's evidence: the expected toxic words, on a log scale, and
    the likeliest one."""
    return [1.0, float(np.log1p(toxic.sum())), float(toxic.max(initial=0.0))]


def fit_scores(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - 0.1 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


class ToxicityModel:
    """Scores texts; without a chain, every text gets the base rate."""

    def __init__(self, lexicon: dict[str, int], chain: Chain | None, weights: np.ndarray, rate: float):
        self.lexicon, self.chain, self.weights, self.rate = lexicon, chain, weights, rate

    def scorer(self):
        levels_of = word_levels(self.lexicon)

        def score(text: str) -> tuple[float, list[dict]]:
            if self.chain is None:
                return self.rate, []
            at, toxic = self.chain.marginals(levels_of(text))
            value = 1 / (1 + np.exp(-float(np.dot(self.weights, _summary(toxic)))))
            hits = dict(zip(at[toxic >= 0.5].tolist(), toxic[toxic >= 0.5].tolist()))
            if not hits:
                return value, []
            # Lower-casing can change a text's length, so offsets come from the text itself.
            found = enumerate(_WORD.finditer(text))
            return value, [{"start": m.start(), "end": m.end(), "probability": hits[i]} for i, m in found if i in hits]

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicityModel:
    """Fit the model on up to ``sample`` labelled documents, chosen by a hash
    of their id.  ``labels`` has doc_id and toxic (0 or 1); an id labelled
    more than once counts as toxic if any label says so.

    Without labels of both sorts the model gives every text the base rate.
    """
    checkpoint_root(docs.sparkSession)
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    # At most ``sample`` pairs of numbers.  Copies of a text count once.
    train = (
        id_and_text(docs)
        .join(F.broadcast(chosen), "doc_id")
        .groupBy(F.xxhash64("text").alias("copy"))
        .agg(F.min_by("text", "doc_id").alias("text"), F.max("toxic").alias("toxic"))
        .drop("copy")
        .checkpoint()
    )
    totals = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    toxic_docs, all_docs = totals.get(1, 0), sum(totals.values())
    rate = toxic_docs / all_docs if all_docs else 0.0
    if len(totals) < 2:
        return ToxicityModel({}, None, np.zeros(3), rate)

    def count_signs():
        def step(rows: dict[str, list]) -> dict[str, list]:
            seen, bad = Counter(), Counter()
            for text, toxic in zip(rows["text"], rows["toxic"]):
                signs = set().union(*map(_signs, set(_WORD.findall(text.lower()))))
                seen.update(signs)
                if toxic:
                    bad.update(signs)
            return {"sign": list(seen), "n": list(seen.values()), "bad": [bad[s] for s in seen]}

        return step

    def odds(bad, clean, log):
        return log((bad + 0.5) / (toxic_docs + 1)) - log((clean + 0.5) / (all_docs - toxic_docs + 1))

    telling = (
        map_batches(train, count_signs, "sign string, n long, bad long")
        .groupBy("sign")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .where("bad >= 5")
        .where(odds(F.col("bad"), F.col("n") - F.col("bad"), F.log) >= _LEVELS[0])
    )
    counts = {r["sign"]: (r["bad"], r["n"]) for r in telling.collect()}
    # A beginning must tell something beyond the commonest word that has it.
    commonest: dict[str, tuple[int, int]] = {}
    for word in (s for s in counts if not s.endswith("*")):
        for sign in _signs(word) - {word}:
            commonest[sign] = max(commonest.get(sign, (0, 0)), counts[word])
    lexicon = {}
    for sign, (bad, n) in counts.items():
        less_bad, less = commonest.get(sign, (0, 0))
        bad, n = bad - less_bad, n - less
        level = sum(odds(bad, max(0, n - bad), np.log) >= limit for limit in _LEVELS)
        if bad >= 5 and level:
            lexicon[sign] = int(level)

    def cut_windows():
        levels_of = word_levels(lexicon)

        def step(rows: dict[str, list]) -> dict[str, list]:
            out, labels = [], []
            for text, toxic in zip(rows["text"], rows["toxic"]):
                levels = levels_of(text)
                padded = np.pad(levels, _REACH)
                # A few places of a text show the chain what it needs.
                for i in np.flatnonzero(levels)[:20].tolist():
                    out.append(padded[i : i + 2 * _REACH + 1].tobytes())
                    labels.append(toxic)
            return {"levels": out, "toxic": labels}

        return step

    windows = map_batches(train, cut_windows, "levels binary, toxic int").toPandas()
    if windows.empty:
        return ToxicityModel({}, None, np.zeros(3), rate)
    levels = np.frombuffer(b"".join(windows["levels"]), np.int8).reshape(len(windows), -1).astype(np.int64)
    chain = fit_chain(levels, ((levels >= _TOXIC_LEVEL) & (windows["toxic"].to_numpy() == 1)[:, None]).astype(np.int64))

    def summarise():
        levels_of = word_levels(lexicon)
        return lambda rows: {
            "features": [_summary(chain.marginals(levels_of(text))[1]) for text in rows["text"]],
            "toxic": rows["toxic"],
        }

    seen = map_batches(train, summarise, "features array<double>, toxic int").toPandas()
    weights = fit_scores(np.stack(seen["features"].to_list()), seen["toxic"].to_numpy())
    return ToxicityModel(lexicon, chain, weights, rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and spans (start, end, probability) of the words
    that are likelier toxic than not.

    Null and empty texts have no spans and the score of a text without any
    telling word.  Repeated rows and rows without an id are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it is fitted on

    def make():
        score = shared.value.scorer()

        def step(rows: dict[str, list]) -> dict[str, list]:
            scored = [score(text) for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "score": [s for s, _ in scored], "spans": [spans for _, spans in scored]}

        return step

    span = "struct<start:int,end:int,probability:double>"
    return map_batches(id_and_text(docs), make, f"doc_id long, score double, spans array<{span}>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns.
    Null and empty texts are scored like a text without any telling word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = "score" + "_" * len(max(docs.columns, key=len))  # a name that no column has

    def make():
        score = shared.value.scorer()
        return lambda texts: [score(text or "")[0] for text in texts]

    return map_columns(docs, ["text"], make, name, "double").where(F.col(name) < threshold).drop(name)


def held_out(doc_id) -> object:
    """Whether a document is kept for testing: a fifth of the ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labels").where(~held_out(F.col("doc_id")))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents; held-out ones are never learned from."""
    docs = read_table(spark, base, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, base)))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
