"""Lexical search against scores of all pairs, on made-up texts."""

import math
import random
import re
from collections import Counter

from chartkeep.llm import lexical_search
from chartkeep.llm.lexical_search import rank_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def _all_pairs(docs, items, k):
    bags = [(i, _terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(term for _, bag in bags for term in bag)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in held}
    rows = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            damping = 25 + 75 * bag.total() * n_docs // n_terms
            score = sum(n * weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * damping)) for t, n in _terms(text).items() if bag[t])
            if score:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def _texts(n, longest):
    words = [f"w{int(random.paretovariate(0.6))}" for _ in range(2000)] + ["É", "é", "Z9", "漢字"]
    return [" ,.-"[i % 4].join(random.choices(words, k=random.randint(0, longest))) for i in range(n)]


def test_equals_scores_of_all_pairs(spark, monkeypatch):
    random.seed(7)
    docs = list(enumerate(_texts(1500, 60)))
    docs += [(i, docs[3][1]) for i in range(2000, 2300)] + [(3000, None), (3001, ""), (3002, "!!")]
    items = list(enumerate(_texts(70, 20) + ["", docs[3][1], "nowhere"]))
    random.shuffle(docs)
    frames = [spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")]
    want = _all_pairs(docs, items, 10)
    assert sorted(map(tuple, rank_documents(*frames).collect())) == want
    # Small trees and small blocks of items change nothing.
    monkeypatch.setattr(lexical_search, "_ITEM_CELLS", 5000)
    assert sorted(map(tuple, rank_documents(*frames).collect())) == want


def test_bounds_drop_pairs_without_scoring_them(monkeypatch):
    random.seed(8)
    vocabulary = {b"t%d" % i: i for i in range(400)}
    weights = lexical_search.np.zeros((40, 400))
    for item in range(40):
        weights[item, item * 10 : item * 10 + 10] = 1000
    search, scored = lexical_search.Search(vocabulary, weights, 4000, 40_000, 10), []
    keep = search._keep
    monkeypatch.setattr(search, "_keep", lambda items, ids, scores: (scored.append(scores.size), keep(items, ids, scores)))
    texts = [" ".join(f"t{random.randrange(40) * 10 + j}" if j % 3 else f"t{i % 40 * 10 + j}" for j in range(10)) for i in range(4000)]
    for at in range(0, 4000, search.rows):
        part = texts[at : at + search.rows]
        search.add(lexical_search.np.arange(at, at + len(part)), part)
    assert sum(scored) < 0.5 * 4000 * 40


def test_odd_tables(spark, docs, none):
    items = spark.createDataFrame([(1, "lazy dog", 0), (1, "tea", 0), (2, None, 0), (None, "dog", 0)], "item_id long, text string, score int")
    rows = rank_documents(docs, items).collect()
    assert [(r["item_id"], r["doc_id"]) for r in rows] == [(1, 1), (1, 2)]
    assert rank_documents(none, items).count() == 0 and rank_documents(docs, items.limit(0)).count() == 0
