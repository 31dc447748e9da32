"""Conversation repair against a search over all edits.  The turns are made up."""

import hashlib
import heapq
import random
from itertools import count, pairwise

from chartkeep.llm import conversations
from chartkeep.llm.conversations import Grammar, apply_repairs, conversation_digests, plan_repairs

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
SPACE = " \t\n\v\f\r"


def _cheapest(turns):
    """Faults, then the cheapest repair by trying edits in the order of cost and audit."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = []
    for i, (_, role, text) in enumerate(turns):
        text_end = text.strip(SPACE)[-1:]
        again = (role, text) in [t[1:] for t in turns[:i]]
        faults.append("blank" if not text_end else "duplicate" if again else "" if text_end in ".!?" else "truncated")
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
    tie, heap, visits = count(), [(0, "", 0, 0, "", ())], {}
    while True:
        cost, audit, _, at, state, lines = heapq.heappop(heap)
        if at > len(turns):
            digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
            return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest
        visits[at, state] = visits.get((at, state), 0) + 1
        if visits[at, state] > 60:
            continue
        push = lambda c, edit, to, role, text: heapq.heappush(heap, (cost + c, audit + edit, next(tie), to, role[:1], (*lines, f"{role}:{text}")))
        if at == len(turns) and state in ("", "a"):
            heapq.heappush(heap, (cost, audit, next(tie), at + 1, state, lines))
        push(5, "I", at, NEXT[state], "")
        if at == len(turns):
            continue
        heapq.heappush(heap, (cost + 2, audit + "D", next(tie), at + 1, state, lines))
        _, role, text = turns[at]
        if faults[at] in ("", "truncated"):
            extra = 5 * (faults[at] == "truncated")
            push(1 + extra, "R", at + 1, NEXT[state], text)
            if role[:1] == NEXT[state][0] or (role[:1] == "s" and not state):
                push(extra, "K", at + 1, role, text)


def _repair(spark, talks):
    rows = [(c, t, r, x, "other", 1) for c, turns in talks.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string, part int").repartition(4)
    plans = plan_repairs(turns)
    digests = {r[0]: r[1] for r in conversation_digests(apply_repairs(turns, plans)).collect()}
    return {r[0]: (*r[1:], digests.get(r[0], hashlib.sha256().hexdigest())) for r in plans.collect()}


def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch):
    random.seed(5)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", "é…", "same."]
    talks = {}
    for conv in range(150):
        turns = [(random.choice([None, *range(9)]), random.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), random.choice(texts) * random.randint(1, 2)) for _ in range(random.randint(1, 8))]
        talks[conv] = turns + random.choices(turns, k=random.randint(0, 2))
    want = {conv: _cheapest(turns) for conv, turns in talks.items()}
    assert _repair(spark, talks) == want
    # The same if conversations are cut into several strings.
    monkeypatch.setattr(conversations, "_SEGMENT", 3)
    assert _repair(spark, talks) == want


def test_long_conversation_in_several_strings(spark):
    turns = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(2500)]
    gaps, *faults, cost, audit, _ = _repair(spark, {1: turns + [turns[7]] * 3000})[1]
    assert (gaps, faults, cost) == (0, [0, 3000, 0, 3000], 6000)
    assert audit == "K" * 8 + "D" * 3000 + "K" * 2492


def test_nulls_and_empty_tables(spark):
    schema = "conv_id string, turn long, role string, text string"
    turns = spark.createDataFrame([("a", None, None, None), (None, 1, "user", "Hi."), ("b", 1, "user", None)], schema)
    plans = plan_repairs(turns)
    assert sorted((r["conv_id"], r["blank"], r["audit"]) for r in plans.collect()) == [("a", 1, "D"), ("b", 1, "D")]
    assert apply_repairs(turns, plans).count() == 0
    assert plan_repairs(turns.limit(0)).count() == 0


def test_rules_do_not_change_repairs():
    random.seed(6)
    rules = [("ua", "Ā"), ("ĀĀ", "ā"), ("dU", "Ă"), ("āā", "ă")]
    for _ in range(300):
        string = "".join(random.choices("uauauauasxUAd", k=random.randint(1, 40)))
        assert Grammar(rules).repair([string]) == Grammar([]).repair([string]) == Grammar(rules).repair([string[:9], string[9:]] if string[9:] else [string])
