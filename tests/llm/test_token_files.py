"""Token files against the tokenizers library, and their layout on disk."""

import glob
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartkeep.llm import token_files


def _vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_give_the_ids_of_the_library(spark, docs, workdir, name):
    odd = [(20, "a\x1cb\x85c d"), (21, "e ́ ΑΣ Σ"), (22, "<|endoftext|>x <|endof text|>"), (23, "don't  \r\n\tI'LL")]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    path = os.path.join(workdir, "tokens")
    token_files.write_token_ids(docs, _vocabulary(name), path, end_id=2)
    rows = token_files.read_token_ids(spark, path).orderBy("start").collect()
    library = Tokenizer.from_file(_vocabulary(name))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is not None, i))
    start = 0
    for row in rows:
        assert row["ids"] == library.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]))
        start += len(row["ids"])
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.token_checksums(token_files.read_token_ids(spark, path)).collect()}
    assert all(sums[r["doc_id"]] == zlib.crc32(np.array(r["ids"], "<u4")) for r in rows)


def test_each_word_is_encoded_once_whatever_marks_follow():
    with open(_vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    assert encoder.by_word
    encoder.encode(pa.array(["tea, tea. tea!!", "tea *** café; café"]))
    encoder.encode(pa.array(["café, tea!!"]))
    assert sorted(encoder.words.to_pylist()) == sorted(["tea", "café", ",", ".", "!!", "***", ";"])


@pytest.mark.parametrize("remembered", [0, 300, 40 << 20])
def test_words_with_marks_have_the_ids_of_the_library(monkeypatch, remembered):
    monkeypatch.setattr(token_files, "_REMEMBERED", remembered)
    # Made up for this test: marks, accents and scripts where a wrong cut would show.
    texts = ["«x». y", "e.\u0301 e\u0301. T\u0308", "don't. dogs' l'eau.'s a..'", "ÀÉß. Σ. ΑΣ. œuf, ½. 12. ǅ.", "İ. ªµº. µ,", "...", "", " a\x00. ", "漢字. x_. x-."]
    path = _vocabulary("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    library = Tokenizer.from_file(path)
    for some in texts, texts[::-1], texts[:4], [""]:
        assert encoder.encode(pa.array(some)).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in some]


def test_layout_allows_selective_reads(spark, workdir):
    path = os.path.join(workdir, "tokens")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("one two"), "id").alias("text"))
    token_files.write_token_ids(docs, _vocabulary("word_bpe_49k.json"), path)
    for file in glob.glob(path + "/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert any("DICTIONARY" in e for e in columns["ids.list.element"].encodings)
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    one = token_files.read_token_ids(spark, path).where("doc_id = 15000").select("doc_id", "start", "n_tokens")
    plan = one._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,15000)" in plan and "ids#" not in plan.split("== Physical Plan ==")[1]
    assert one.count() == 1


def test_empty_table(spark, none, workdir):
    path = os.path.join(workdir, "tokens")
    token_files.write_token_ids(none, _vocabulary("word_bpe_49k.json"), path)
    assert token_files.read_token_ids(spark, path).count() == 0
