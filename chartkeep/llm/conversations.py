"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has user and assistant in turn, user first
and assistant last, perhaps after one system turn.  A turn matters to the repair
by its role and fault alone, so a conversation is a string of a few symbols.
Re-Pair rules name the symbol pairs that are frequent in the whole corpus.  Each
symbol and each rule has one min-plus matrix: the cheapest edits that lead from
one role to another, with their audit as a rope.  A rule's matrix is the product
of its parts' and serves all conversations.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, count, groupby, pairwise, repeat
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartkeep.session import scratch_dir

RETAG, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn is free
_SPACE = " \t\n\v\f\r"
_LEGAL = {"su", "ua", "au"}
_FAULTS = "blank", "duplicate", "truncated"
_STATES = "", "s", "u", "a"  # initial of the last role so far
# Symbols: a role's initial (x: any other), upper case if the text is cut off; d must go.
_SYMBOLS = "suaxSUAXd"
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_SEGMENT = 1000  # turns in one string; longer conversations have several
_ROUNDS = 6

Rope = str | tuple
Matrix = list[list[tuple[float, int, Rope]]]  # cost, place of the audit within the row, audit


def _flatten(rope: Rope) -> str:
    parts, stack = [], [rope]
    while stack:
        one = stack.pop()
        stack.extend(reversed(one)) if isinstance(one, tuple) else parts.append(one)
    return "".join(parts)


def _symbol_matrix(symbol: str) -> Matrix:
    """The cheapest edits of one turn from each role to each, with the turns
    inserted before it.  Equal costs go by the smaller audit."""
    extra = TRUNCATED if symbol.isupper() else 0
    matrix = []
    for start in _STATES:
        best = dict.fromkeys(_STATES, (inf, ""))
        state, inserted = start, 0
        for inserted in range(3):  # two insertions reach every role that insertions can reach
            before, cost = "I" * inserted, INSERT * inserted
            options = [(state, cost + DELETE, before + "D")]
            if symbol != "d":
                options.append((_NEXT[state], cost + RETAG + extra, before + "R"))
                role = symbol.lower()
                if role == _NEXT[state] or (role == "s" and state == ""):
                    options.append((role, cost + extra, before + "K"))
            for end, total, audit in options:
                best[end] = min(best[end], (total, audit))
            state = _NEXT[state]
        order = sorted(_STATES, key=lambda end: best[end][1])
        matrix.append([(best[end][0], order.index(end), best[end][1]) for end in _STATES])
    return matrix


def _product(left: Matrix, right: Matrix) -> Matrix:
    """Edits of two stretches in a row.

    Audits from one role to different ones differ before either ends, as each
    ends with the edit of the same turn.  So the first stretch decides which of
    two joined audits is smaller, and no audit needs to be written out.
    """
    rows = []
    for row in left:
        cells = []
        for end in range(4):
            cost, place, middle = min((row[m][0] + right[m][end][0], row[m][1], m) for m in range(4))
            cells.append((cost, (place, right[middle][end][1]), (row[middle][2], right[middle][end][2])))
        order = sorted(range(4), key=lambda end: (cells[end][0] == inf, cells[end][1]))
        rows.append([(cost, order.index(end), rope) for end, (cost, _, rope) in enumerate(cells)])
    return rows


class Grammar:
    """The matrices of all symbols and rules; a rule names a pair of symbols."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules
        self.matrices = {symbol: _symbol_matrix(symbol) for symbol in _SYMBOLS}
        for pair, name in rules:
            self.matrices[name] = _product(*map(self.matrices.__getitem__, pair))
        self.known: dict[str, tuple[int, str]] = {}

    def repair(self, strings: list[str]) -> tuple[int, str]:
        """Cost and audit of the cheapest repair of one conversation's strings."""
        key = strings[0] if len(strings) == 1 else None
        if key in self.known:
            return self.known[key]
        total = None
        for string in strings:
            for pair, name in self.rules:
                string = string.replace(pair, name)
            matrices = [self.matrices[symbol] for symbol in string]
            # Only the row of the empty start matters from here on.
            total = reduce(_product, matrices, [matrices.pop(0)[0]] if total is None else total)
        # An open user turn needs an answer, and a lone system turn a whole exchange.
        closing = {"": 0, "s": 2, "u": 1, "a": 0}
        ends = [(cost + INSERT * closing[end], place, (rope, "I" * closing[end])) for end, (cost, place, rope) in zip(_STATES, total[0])]
        cost, _, rope = min(ends, key=lambda end: end[:2])
        found = int(cost), _flatten(rope)
        if key is not None:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[key] = found
        return found


def _learn_rules(strings: DataFrame) -> list[tuple[str, str]]:
    """Re-Pair over all strings: name the most frequent pairs, replace them,
    and go on.  Pairs that share no symbol are named in one round."""
    rules: list[tuple[str, str]] = []
    for _ in range(_ROUNDS):
        letters = F.split("symbols", "")
        pairs = strings.select(F.explode(F.transform(letters, lambda c, i: F.concat(c, F.get(letters, i + 1)))).alias("pair"))
        counts = pairs.where("length(pair) = 2").groupBy("pair").count().where("count > 1")
        used: set[str] = set()
        for row in counts.orderBy(F.desc("count"), "pair").limit(200).collect():
            if not used & set(row["pair"]):
                used |= set(row["pair"])
                rules.append((row["pair"], chr(0x100 + len(rules))))
                strings = strings.select(F.replace("symbols", F.lit(rules[-1][0]), F.lit(rules[-1][1])).alias("symbols"))
        if not used:
            break
    return rules


def _clean(turns: DataFrame) -> DataFrame:
    """The four columns, and those that order a conversation's turns.  Turns with
    equal numbers are ordered by role and text."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    return rows.withColumns({"opening": F.left("text", F.lit(32)), "digest": F.unhex(F.sha2("text", 256))})


_ORDER = ["conv_id", "turn", "role", "opening", "digest"]
_SEGMENTS = (
    "segment long, symbols string, blank long, duplicate long, truncated long, illegal long, "
    "first_role string, last_role string, first_turn long, last_turn long, turns long"
)
_PLANS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _per_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """The rows of each conversation, from batches in which they stand together."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 1000) for row in batch.slice(at, 1000).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _batched(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _with_fields(turns: DataFrame, fields: str) -> StructType:
    spark = turns.sparkSession
    return StructType([turns.schema["conv_id"], *spark.createDataFrame([], fields).schema])


def _segments(rows: DataFrame) -> DataFrame:
    """Conversations as strings of symbols, with their counts of faults."""
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1)).alias("last")
    # Identical turns are counted, so no number of copies meets in one task.
    distinct = rows.groupBy(*_ORDER, last).agg(F.count(F.lit(1)).alias("times"))
    key = ["conv_id", "role", "digest"]
    first = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first")
    repeated = distinct.groupBy(*key).agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = distinct.join(repeated, key, "left").select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "role", "opening", "digest", "last", "times",
        F.coalesce(~F.col("turn").eqNullSafe(F.col("first.turn")) & F.col("first").isNotNull(), F.lit(False)).alias("again"),
    )
    # Range partitions split even a single conversation that holds most turns.
    ordered = marked.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    ordered = ordered.select("conv_id", F.spark_partition_id().alias("part"), "turn", "initial", "last", "times", "again")
    schema = _with_fields(rows, _SEGMENTS)
    arrow = to_arrow_schema(schema)

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        number = count()
        for conv_id, same in _per_conversation(batches):
            turns = ((row["part"], row["turn"], row["initial"], fault) for row in same for fault in _faults(row))
            for piece in batched(turns, _SEGMENT):
                parts, places, roles, faults = zip(*piece)
                numbers = [turn for turn in places if turn is not None] or [None]
                yield {
                    "conv_id": conv_id,
                    "segment": (parts[0] << 33) + next(number),
                    "symbols": "".join(map(_symbol, roles, faults)),
                    **{fault: faults.count(fault) for fault in _FAULTS},
                    "illegal": sum(a + b not in _LEGAL for a, b in pairwise(roles)),
                    "first_role": roles[0],
                    "last_role": roles[-1],
                    "first_turn": numbers[0],
                    "last_turn": numbers[-1],
                    "turns": len({*numbers} - {None}),
                }

    return ordered.mapInArrow(lambda batches: _batched(strings(batches), arrow), schema)


def _faults(row: dict) -> Iterator[str]:
    """The first fault of a turn, then those of its copies."""
    blank = not row["last"]
    yield "blank" if blank else "duplicate" if row["again"] else "" if row["last"] in ".!?" else "truncated"
    yield from repeat("blank" if blank else "duplicate", row["times"] - 1)


def _symbol(role: str, fault: str) -> str:
    if fault in ("blank", "duplicate"):
        return "d"
    symbol = role if role in ("s", "u", "a") else "x"
    return symbol.upper() if fault else symbol


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation: one row per conv_id.

    Turns are taken by number, those without one first, and equal numbers by role
    and text.  A turn's first fault counts: ``blank`` (only white space),
    ``duplicate`` (its role and text came before) or ``truncated`` (no closing
    mark at the end).  ``gaps`` are missing numbers, and ``illegal`` counts
    neighbours whose roles may not follow each other.  ``audit`` has one letter
    per edit: K keep, R change the role, D delete, I insert an empty turn.  Of
    equally cheap repairs, the one with the smallest audit is taken.

    Null roles and texts count as empty, and rows without a conv_id are left out.
    Other columns are not used.
    """
    path = scratch_dir(turns.sparkSession, "conversation-strings")
    segments = _segments(_clean(turns))
    segments.write.parquet(path)
    segments = turns.sparkSession.read.schema(segments.schema).parquet(path)
    rules = _learn_rules(segments)
    schema = _with_fields(turns, _PLANS)
    arrow = to_arrow_schema(schema)

    def plans(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        grammar = Grammar(rules)
        for conv_id, same in _per_conversation(batches):
            plan, last, numbers, seen = Counter(), None, [], []
            for one in same:
                plan.update({name: one[name] for name in (*_FAULTS, "illegal", "turns")})
                if last:
                    plan["illegal"] += last["last_role"] + one["first_role"] not in _LEGAL
                    plan["turns"] -= one["first_turn"] is not None and last["last_turn"] == one["first_turn"]
                last = one
                seen.append(one["symbols"])
                numbers += [turn for turn in (one["first_turn"], one["last_turn"]) if turn is not None]
                numbers = numbers[:1] + numbers[-1:]
            cost, audit = grammar.repair(seen)
            gaps = numbers[-1] - numbers[0] + 1 - plan["turns"] if numbers else 0
            counts = {name: plan[name] for name in (*_FAULTS, "illegal")}
            yield {"conv_id": conv_id, "gaps": gaps, **counts, "cost": cost, "audit": audit}

    together = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return together.mapInArrow(lambda batches: _batched(plans(batches), arrow), schema)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), role, text and the edit that
    made the turn.  Inserted turns have an empty text.

    A conversation's turns come out together and in order, from one task that
    holds none but the current batch.
    """
    rows = _clean(turns).select(*_ORDER, "text", F.lit(None).cast("string").alias("audit"))
    # The plan goes before its turns, so that both can be read in one pass.
    merged = rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    together = merged.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER[1:])
    schema = _with_fields(turns, "place long, role string, text string, edit string")
    arrow = to_arrow_schema(schema)

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, same in _per_conversation(batches):
            state, place = "", 0
            for edit in next(same)["audit"]:
                row = {"role": None, "text": ""} if edit == "I" else next(same)
                if edit == "D":
                    continue
                role = row["role"] if edit == "K" else {"u": "user", "a": "assistant"}[_NEXT[state]]
                yield {"conv_id": conv_id, "place": place, "role": role, "text": row["text"], "edit": edit}
                state, place = role[0], place + 1

    return together.select("conv_id", "role", "text", "audit").mapInArrow(lambda batches: _batched(repaired(batches), arrow), schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines, from the result of
    ``apply_repairs``.  Conversations without turns have no row."""
    schema = _with_fields(repaired, "repaired_sha256 string")
    arrow = to_arrow_schema(schema)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, same in _per_conversation(batches):
            digest = hashlib.sha256()
            for row in same:
                digest.update(f"{chr(10) if row['place'] else ''}{row['role']}:{row['text']}".encode())
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    return repaired.mapInArrow(lambda batches: _batched(digests(batches), arrow), schema)
