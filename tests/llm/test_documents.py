"""Operators on whole documents against brute force and reference libraries."""

import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartkeep.llm import decontamination, repeats, segmentation, sharding, simhash, token_counts, topk, toxicity
from tests.llm.conftest import LINE


def _vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_shards(docs, none):
    rows = sharding.assign_shards(docs, 5, buckets=3).collect()
    assert len(rows) == docs.count() and all(r["grown_shard"] in (r["shard"], 5) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(none, 5).count() == 0


def test_an_added_shard_takes_its_part_only(spark):
    keys = spark.range(20_000)
    place = lambda n: sharding.jump_hash(F.col("id"), n)["at"]
    moved = keys.select(place(60).alias("a"), place(61).alias("b")).where("a <> b")
    assert {r["b"] for r in moved.select("b").distinct().collect()} == {60}
    assert 200 < moved.count() < 460


def test_near_duplicate_groups(spark, docs, none):
    random.seed(3)
    base = [random.getrandbits(64) for _ in range(40)]
    values = {v ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 3))) for v in base for _ in range(8)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    edges = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    assert all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() <= 2 for r in edges.collect())
    got = {r["node"]: r["component"] for r in simhash.connected_components(edges).collect()}
    group = {v: v for v in signed}
    for _ in signed:  # spread the smallest label until nothing changes
        new = {v: min(group[w] for w in signed if ((v ^ w) & (1 << 64) - 1).bit_count() <= 2) for v in signed}
        if new == group:
            break
        group = new
    assert {v: got.get(v, v) for v in signed} == group
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found[1] == found[2] == 1 and found[4] == found[5] == found[6] == 4
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [1, 3, 4, 7, 8]
    assert simhash.near_duplicates(none).count() == 0


def test_token_counts(docs, none):
    from tokenizers import Tokenizer

    path = _vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [r["text"] or "" for r in docs.collect()] + ["aaaaaaa 's　 12½ \x1c\r\n  end  "]
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(json.load(file))
    assert counter.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_tokens(docs, path).count() == docs.count()
    assert token_counts.count_tokens(none, path).count() == 0


def test_segmentations(docs, none):
    path = _vocabulary("piece_bpe_32k.model")
    pieces = segmentation.Pieces(path)
    for row in segmentation.sample_segmentations(docs, path, 3).collect():
        cuts = [tuple(s["ids"]) for s in row["segmentations"]]
        assert len(set(cuts)) == len(cuts) >= 1
        assert all(pieces.decode(ids) == (row["text"] or "") for ids in cuts)
    assert segmentation.sample_segmentations(none, path).count() == 0
    everything = segmentation.sample(pieces, ["the cat"], [5], 10_000)[0]
    assert len({tuple(s["ids"]) for s in everything}) == len(everything)
    assert abs(sum(np.exp(s["log_prob"]) for s in everything) - 1) < 1e-6


def test_top_k(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 0.1, 8).round(2)], 1) for i in range(300)]
    bad = [(20, None, 1), (None, rows[0][1], 1), (40_000, [1.0, None], 1), (60_000, [float("nan")] * 8, 1), rows[5]]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, score int")
    values = np.floor(64 * np.array([v for _, v, _ in rows])).astype(int)
    got = {}
    for r in topk.top_k(df, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for query in range(0, 300, 20):
        scores = values @ values[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
        assert got.pop(query) == [(i, scores[i]) for i in best]
    assert not got and topk.top_k(df.limit(0), F.lit(True), 7).count() == 0


def test_top_k_over_many_blocks_and_batches(spark, monkeypatch):
    for name, value in {"_BLOCK_ROWS": 70, "_SMALL_BATCH": 9, "_LARGE_BATCH": 40}.items():
        monkeypatch.setattr(topk, name, value)
    rng = np.random.default_rng(5)
    values = rng.integers(-300, 300, (260, 6))
    df = spark.createDataFrame([(i, [x / 64 for x in v.tolist()]) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    rows = topk.top_k(df, F.col("vec_id") % 2 == 0, 5).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, 260, 2):
        scores = values @ values[query]
        best = [i for i in np.lexsort((np.arange(260), -scores)) if i != query][:5]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert [tuple(r) for r in rows] == expected


def test_blocks_of_a_large_table_are_small_and_copied_few_times():
    blocks, batches = topk.grid(600_000, 30_000, 64)
    assert blocks * batches <= 100
    rows = pa.table({"id": [2, 1], "v": pa.array([[-64, 64], [1, 2]], pa.list_(pa.int64())), "part": [0, 0]})
    packed = topk.pack(rows)
    assert len(packed["flat"][0].as_py()) == 4
    ids, vectors = topk.unpack(packed)
    assert ids.tolist() == [1, 2] and vectors.tolist() == [[1, 2], [-64, 64]]


def test_top_k_of_large_components(spark):
    rows = [(0, [1.0, 1.0]), (1, [1.9e6, -3.0]), (2, [1.5e6, 0.0]), (3, [-2.5e6, 7.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in topk.top_k(df, F.col("vec_id") == 0, 3).orderBy("rank").collect()]
    exact = sorted(((-64 * 64 * int(sum(v)), i) for i, v in rows[1:]))
    assert got == [(0, rank, i, -score) for rank, (score, i) in enumerate(exact, 1)]
    for large in (1e9, 1e300, -1e300):
        with pytest.raises(OverflowError):
            topk.top_k(df.union(spark.createDataFrame([(4, [large, 0.0])], df.schema)), F.col("vec_id") == 0, 3)


def test_short_items_and_scripts_without_spaces(spark):
    items = spark.createDataFrame([(1, "Zebra crossing"), (2, "春眠不覚暁処処聞啼鳥"), (3, "?!"), (4, None)], "item_id long, text string")
    texts = ["a zebra, crossing the road", "crossing zebra", "昔の詩に春眠不覚暁処処聞啼鳥とある", "春眠不覚", "zebra"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contaminated(df, items).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(0, 1), (2, 2)]
    assert {r["doc_id"] for r in decontamination.drop_contaminated(df, items).collect()} == {1, 3, 4}


def test_reordered_passages_are_found(spark, docs, none):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "too short"), (3, None), (1, " ".join(words))], "item_id long, text string")
    swapped = " ".join(words[20:] + ["and"] + words[:20])
    texts = [(1, swapped.upper()), (2, " ".join(words[:25])), (3, LINE), (None, f"{swapped}, {swapped}")]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["coverage"], r["tiles"]) for r in decontamination.contaminated(df, items).collect()}
    # The doubled text has the whole item in one run, where its copies meet.
    assert found == {1: (1, 1.0, 2), None: (1, 1.0, 1)}
    assert {r["doc_id"] for r in decontamination.contaminated(df, items, block_bytes=50).collect()} == set(found)
    assert decontamination.drop_contaminated(df, items).count() == 2
    assert decontamination.contaminated(docs, items.limit(0)).count() == decontamination.contaminated(none, items).count() == 0


def test_repeats_against_all_substrings(spark, docs, none):
    random.seed(5)
    parts = ["".join(random.choice("abcé ") for _ in range(60)) for _ in range(8)]
    texts = [(i, "".join(random.choices(parts, k=random.randint(0, 6)))) for i in range(60)] + [(100, None)]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    seen, expected = set(), {}
    for doc, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        expected[doc] = (int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    df = df.union(df.where("doc_id = 7"))  # a repeated row does not repeat itself
    expected_rows = sorted([*expected.items(), (7, expected[7])])
    for batches in (1, 3):
        rows = repeats.remove_repeats(df, 100, batches).collect()
        assert sorted((r["doc_id"], (r["n_removed"], hashlib.sha256(r["kept"]).hexdigest())) for r in rows) == expected_rows
    assert repeats.remove_repeats(docs).count() == docs.count() and repeats.remove_repeats(none).count() == 0


def test_toxicity_learns_from_document_labels(spark, docs, none):
    """Mild insults stand in for toxic words."""
    random.seed(6)
    rows = [(i, " ".join(random.sample(LINE.split(), 12) + (["numbskull"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.where("doc_id < 300"))
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(df, model).collect()}
    assert all((scored[i]["score"] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 300)
    span = scored[396]["spans"][0]
    assert rows[396][1][span["start"] : span["end"]] == "numbskull"
    assert toxicity.drop_toxic(df, model).count() == 300
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(none, df)).count() == docs.count()


def test_chain_equals_a_pass_over_every_word():
    chain = toxicity.Chain(np.array([-1.0, 0.2, 1, 2, 3]), np.array([[0.5, -1], [-0.3, 0.8]]))
    rng = np.random.default_rng(0)
    for n in range(1, 40):
        levels = np.where(rng.random(n) < 0.3, rng.integers(1, 5, n), 0).astype(np.int8)
        weight = chain.weight[levels]
        forward, backward = [weight[0]], [np.ones(2)]
        for i in range(1, n):
            forward.append((forward[-1] @ chain.step) * weight[i])
            backward.append(chain.step @ (weight[n - i] * backward[-1]))
        both = np.array(forward) * np.array(backward[::-1])
        at, toxic = chain.marginals(levels)
        assert np.allclose((both[:, 1] / both.sum(axis=1))[at], toxic)
