"""Sample distinct segmentations of texts into the pieces of a vocabulary.

Every way to cut a text is a path through a lattice of pieces.  The ``k`` paths
with the highest Gumbel-perturbed log-probabilities are ``k`` samples without
replacement.  A search from the top down finds them without listing the
others: a set of paths that share a beginning has a known total probability,
so the highest perturbed value in it can be drawn at once, and only the set
with the highest value is ever opened.
"""

from __future__ import annotations

import os
import re

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartkeep.llm.common import map_columns, read_table

_SPACE = "▁"  # stands for a blank in the pieces
_LITERAL = "\ud800"  # stands for that character where a text has it itself; no text has this one
_END = "\ud801"  # ends each unit; no text has this one either
_UNIT = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


def _mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Random bits that depend on the keys and the salt alone (the SplitMix64
    generator, used as a hash)."""
    x = keys + np.uint64((salt * 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _noise(keys: np.ndarray, salt: int) -> np.ndarray:
    """Uniform numbers in [0, 1), with 30 bits so that a node's number can be
    added without rounding."""
    return (_mix(keys, salt) >> np.uint64(34)).astype(np.float64) * 2.0**-30


class Pieces:
    """A vocabulary's pieces with their weights, and the way back to text."""

    def __init__(self, model: str):
        vocab = sentencepiece.SentencePieceProcessor(model_file=model)
        size = vocab.vocab_size()
        plain = [i for i in range(size) if not (vocab.is_byte(i) or vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_unused(i))]
        names, scores = [vocab.id_to_piece(i) for i in range(size)], [vocab.get_score(i) for i in range(size)]
        if any(_SPACE in names[i].lstrip(_SPACE) for i in plain):
            raise ValueError("pieces that go on after a blank are not supported")
        # Merge vocabularies score a piece by its rank; taking 1 / rank as its
        # weight follows the usual law of word frequencies.
        ranked = min(scores[i] for i in plain) < -100
        weights = {names[i]: 1 / (2 - scores[i]) if ranked else float(np.exp(scores[i])) for i in plain}
        self.longest = max(map(len, weights))
        # The trie of all pieces.  State 0 is the root; a step is looked up by
        # the state and the letter in one sorted array.
        states = {name[:n]: 0 for name in weights for n in range(len(name) + 1)}
        states = {prefix: i for i, prefix in enumerate(sorted(states))}
        steps = sorted((states[p[:-1]] << 21 | ord(p[-1]), i) for p, i in states.items() if p)
        self.steps, self.targets = (np.array(c, np.int64) for c in zip(*steps))
        self.piece = np.full(len(states), -1, np.int32)
        self.weight = np.zeros(len(states))
        for i in plain:
            self.piece[states[names[i]]], self.weight[states[names[i]]] = i, weights[names[i]]
        self.bytes = {int(names[i][1:-1], 16): i for i in range(size) if vocab.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.ascii = np.array([self.bytes[b] for b in range(128)], np.int32)
        # The first step of the trie, by letter; -1 if no piece starts with it.
        self.roots = np.full(0x110000, -1, np.int32)
        root = self.steps < 1 << 21
        self.roots[self.steps[root]] = self.targets[root]
        self.rare = 1 / (size + 2)
        self.text = [b""] * size
        for i in plain:
            self.text[i] = names[i].replace(_SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])

    def decode(self, ids) -> str:
        """The text that the pieces were cut from."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


class Lattices:
    """The lattices of distinct units (blanks and the word after them).

    Nodes are the places before each letter of all units in a row, with one
    more at the end of each.  Edge ``node * width + n`` takes the next n + 1
    letters as one piece; its chance is that of the ways through it among all
    that leave the node.
    """

    def __init__(self, pieces: Pieces, units: list[str]):
        units = sorted(set(units), key=len, reverse=True)
        self.pieces = pieces
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        first = np.cumsum(lengths + 1) - lengths - 1
        self.first = dict(zip(units, first.tolist()))
        joined = _END.join(units) + _END * (1 + pieces.longest)
        letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        self.ends = letters == ord(_END)
        self._follow_pieces(letters)
        self._weigh(first, lengths)

    def _follow_pieces(self, letters: np.ndarray) -> None:
        """Find the pieces from every node at once, a letter longer each time."""
        trie = self.pieces
        state = trie.roots[letters].astype(np.int64)
        at = np.flatnonzero(state >= 0)
        state = state[at]
        found = []
        for n in range(trie.longest):
            if n:
                step = state << 21 | letters[at + n]
                place = np.minimum(np.searchsorted(trie.steps, step), len(trie.steps) - 1)
                known = trie.steps[place] == step
                at, state = at[known], trie.targets[place[known]]
            if not len(at):
                break
            found.append((at, state))
        self.width = max(1, len(found))  # no wider than these units need
        self.piece = np.full((len(letters), self.width), -1, np.int32)
        self.chance = np.zeros((len(letters), self.width))
        for n, (at, state) in enumerate(found):
            self.piece[at, n] = trie.piece[state]
            self.chance[at, n] = trie.weight[state]
        # A letter without a piece of its own is spelt in bytes; the edge keeps
        # the letter, below -1, until the result is put together.
        alone = np.flatnonzero((self.piece[:, 0] < 0) & ~self.ends)
        self.piece[alone, 0] = -2 - letters[alone]
        self.chance[alone, 0] = trie.rare**3

    def _weigh(self, first: np.ndarray, lengths: np.ndarray) -> None:
        """Turn the pieces' weights into chances, from the units' ends back."""
        rest = self.ends.astype(np.float64)  # total weight of the ways to the end
        reach = np.arange(1, self.width + 1)
        for left in range(1, int(lengths.max(initial=0)) + 1):
            n = int(np.searchsorted(-lengths, -left, "right"))  # units are sorted by length
            at = first[:n] + lengths[:n] - left
            ways = self.chance[at] * rest[at[:, None] + reach]
            total = ways.sum(axis=1)
            self.chance[at] = ways / total[:, None]
            rest[at] = total
            small = at[total < 1e-100]
            if len(small):  # only the next few nodes are ever compared
                near = small[:, None] + np.arange(self.width + 1)
                own = np.cumsum(self.ends[near], axis=1) - self.ends[near] == 0
                rest[near[own]] *= 1e100
        self.reach = np.cumsum(self.chance, axis=1)
        self.reach /= np.maximum(self.reach[:, -1:], 1e-300)

    def starts(self, units: list[str]) -> np.ndarray:
        return np.fromiter(map(self.first.__getitem__, units), np.int64, len(units))

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from every node to the end of its unit, all at once.
        Returns the edges in order and the position in ``nodes`` of each."""
        active, at, steps = np.arange(len(nodes)), nodes, []
        while len(active):
            n = (self.reach[at] <= _noise(keys[active], len(steps))[:, None]).sum(axis=1)
            steps.append((active, at * self.width + n))
            at = at + n + 1
            going = ~self.ends[at]
            active, at = active[going], at[going]
        lengths = np.zeros(len(nodes), np.int64)
        for active, _ in steps:
            lengths[active] += 1
        offsets = np.cumsum(lengths) - lengths
        path = np.empty(int(lengths.sum()), np.int64)
        for i, (active, edge) in enumerate(steps):
            path[offsets[active] + i] = edge
        return path, np.repeat(np.arange(len(nodes)), lengths)

    def log(self, edges) -> np.ndarray:
        return np.log(self.chance.ravel()[edges])

    def ids(self, path: np.ndarray) -> np.ndarray:
        """The pieces of a path, with letters spelt in bytes where needed."""
        ids = self.piece.ravel()[path]
        ascii = (ids < -1) & (ids >= -2 - 127)
        ids[ascii] = self.pieces.ascii[-2 - ids[ascii]]
        if ids.min(initial=0) >= 0:
            return ids
        spelt = []
        for i in ids.tolist():
            letter = chr(-2 - i) if i < 0 else ""
            letter = _SPACE if letter == _LITERAL else letter
            spelt += [self.pieces.bytes[b] for b in letter.encode("utf-8", "surrogatepass")] if letter else [i]
        return np.array(spelt, np.int32)


class _Search:
    """One text's open sets: for each path found, those that leave it at each
    of its edges, with the highest perturbed value in each."""

    def __init__(self, key: int, starts: np.ndarray):
        self.key, self.starts, self.found, self.open = key, starts, [], []
        first = float(_noise(np.array([key], np.uint64), 1)[0])
        self.value = -np.log(-np.log(max(first, 1e-12)))  # the best of all paths
        self.prefix, self.unit = np.zeros(0, np.int64), 0  # of the path being drawn
        self.prefix_units = self.prefix
        self.pending = starts

    def accept(self, lattices: Lattices, edges: np.ndarray, units: np.ndarray) -> None:
        """Take the drawn rest of a path and open the sets that leave it."""
        logs = lattices.log(edges)
        before = lattices.log(self.prefix).sum() + np.cumsum(logs) - logs
        with np.errstate(divide="ignore"):
            mass = before + np.log(-np.expm1(np.minimum(logs, 0)))
        keys = np.uint64(self.key) + np.arange(len(edges), dtype=np.uint64)
        values = self._below(mass, self.value, _noise(keys, 1000 + len(self.found)))
        path = np.concatenate([self.prefix, edges])
        owners = np.concatenate([self.prefix_units, units])
        self.found.append((path, float(lattices.log(path).sum()), self.value))
        self.open.append([values, len(self.prefix), path, owners, {}])

    @staticmethod
    def _below(mass: np.ndarray, limit: float, uniform: np.ndarray) -> np.ndarray:
        """Gumbel values of sets with these log-masses, given that they lie below the limit."""
        draws = -np.log(np.maximum(uniform, 2.0**-31))
        with np.errstate(invalid="ignore"):
            return np.where(np.isneginf(mass), -np.inf, mass - np.log(np.exp(np.minimum(mass - limit, 700)) + draws))

    def best(self) -> tuple[float, int, int]:
        tops = [(float(o[0].max(initial=-np.inf)), i) for i, o in enumerate(self.open)]
        value, i = max(tops, default=(-np.inf, -1))
        return value, i, int(self.open[i][0].argmax()) if value > -np.inf else -1

    def leave(self, lattices: Lattices) -> bool:
        """Open the best set: choose its first edge and leave the rest of the
        path to be drawn.  False if every path has been found."""
        value, i, j = self.best()
        if value == -np.inf:
            return False
        values, offset, path, owners, taken = self.open[i]
        at = offset + j
        used = taken.setdefault(j, [int(path[at])])
        first = used[0] - used[0] % lattices.width
        others = [e for e in range(first, first + lattices.width) if e not in used and lattices.chance.flat[e] > 0]
        chances = lattices.chance.ravel()[others]
        number = np.array([self.key + at], np.uint64)
        draw = float(_noise(number, 2000 + len(self.found))[0]) * chances.sum()
        pick = others[min(int(np.searchsorted(np.cumsum(chances), draw, "right")), len(others) - 1)]
        used.append(pick)
        left = chances.sum() - lattices.chance.flat[pick] if len(others) > 1 else 0.0
        if left > 0:
            mass = np.array([lattices.log(path[:at]).sum() + np.log(left)])
            values[j] = self._below(mass, value, _noise(number, 3000 + len(self.found)))[0]
        else:
            values[j] = -np.inf
        self.value, self.unit = value, int(owners[at])
        self.prefix, self.prefix_units = np.append(path[:at], pick), owners[: at + 1]
        node = pick // lattices.width + pick % lattices.width + 1
        rest, ended = self.starts[self.unit + 1 :], bool(lattices.ends[node])
        self.pending = rest if ended else np.concatenate([[node], rest])
        self.unit += ended
        return True


def sample(pieces: Pieces, texts: list[str], keys: list[int], k: int) -> list[list[dict]]:
    """Up to ``k`` distinct segmentations of each text, best value first."""
    units = [_UNIT.findall((_SPACE + t.replace(_SPACE, _LITERAL).replace(" ", _SPACE))) for t in texts]
    row = [u for own in units for u in own]
    lattices = Lattices(pieces, row)
    nodes = lattices.starts(row)
    cuts = np.cumsum([len(own) for own in units])[:-1]
    searches = [_Search(key, own) for key, own in zip(keys, np.split(nodes, cuts))]
    going = searches
    for turn in range(k):
        if turn:
            going = [s for s in going if s.leave(lattices)]
        if not going:
            break
        sizes = [len(s.pending) for s in going]
        ends = np.cumsum(sizes)
        seeds = np.repeat(np.array([s.key for s in going], np.uint64), sizes)
        place = np.arange(len(seeds)) - np.repeat(ends - sizes, sizes)
        drawn = _mix(seeds + place.astype(np.uint64), 4000 + turn)
        path, owner = lattices.walk(np.concatenate([s.pending for s in going]), drawn)
        borders = np.searchsorted(owner, ends[:-1])
        for s, edges, own, start in zip(going, np.split(path, borders), np.split(owner, borders), ends - sizes):
            s.accept(lattices, edges, own - start + s.unit)
    out = []
    for s in searches:
        next_best = s.best()[0]
        out.append([
            {"ids": lattices.ids(path), "log_prob": log, "log_inclusion": _log_inclusion(log - next_best)}
            for path, log, _ in s.found
        ])
    return out


def _portions(lengths: list[int], most: int = 120_000) -> list[slice]:
    """Slices of texts with about ``most`` letters each, to bound the lattices' memory."""
    cuts, size = [0], 0
    for i, length in enumerate(lengths):
        if size and size + length > most:
            cuts.append(i)
            size = 0
        size += length
    return [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(lengths)])]


def _log_inclusion(excess: float) -> float:
    """Log of the chance that a path's value exceeds the best one left out."""
    if excess < -30:
        return excess
    return float(np.log(-np.expm1(-np.exp(min(excess, 700.0)))))


def sample_segmentations(docs: DataFrame, model: str, k: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with ``segmentations``: up to ``k`` distinct ways to cut
    the whole text, each with its piece ids, log-probability and log-inclusion
    score (the chance to be among the k, given the best one left out).

    ``model`` is the path of a SentencePiece vocabulary with byte pieces, read
    by the Spark driver.  The draws depend on the row's id and text alone.
    Other columns stay.  A null text counts as empty, and an empty one has the
    pieces of a single blank.  Repeated rows get equal samples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(model))  # as large as the vocabulary
    key = "key"
    while key in docs.columns:
        key += "_"

    def make():
        pieces = shared.value

        def step(texts: list[str | None], keys: list[int]) -> list[list[dict]]:
            pairs = [(text or "", key % (1 << 64)) for text, key in zip(texts, keys)]
            portions = _portions([len(text) for text, _ in pairs])
            return [s for part in portions if pairs for s in sample(pieces, *zip(*pairs[part]), k)]

        return step

    kind = "array<struct<ids:array<int>,log_prob:double,log_inclusion:double>>"
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col)))
    return map_columns(keyed, [text_col, key], make, "segmentations", kind).drop(key)


def sampled_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Two distinct segmentations of every document, one row for each.
    ``folder`` holds the vocabulary files (default: TOKENIZER_DIR)."""
    model = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sampled = sample_segmentations(read_table(spark, base, "documents").select("doc_id", "text"), model, 2)
    return sampled.select("doc_id", F.posexplode("segmentations").alias("sample", "s")).select(
        "doc_id", "sample", F.size("s.ids").alias("n_pieces"), "s.log_prob", "s.log_inclusion", "s.ids"
    )
