"""Clean a text corpus and cut it into pieces for training a language model.

Each stage gets the documents that the one before it kept, written as Parquet
and read again, and returns them with the same columns; the last one adds the
sampled segmentations.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chartkeep.llm import decontamination, pii, segmentation, simhash, toxicity
from chartkeep.llm.common import read_table
from chartkeep.session import scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, toxicity.training_labels(spark, sf_dir)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are at most two bits apart."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return pii.redact_documents(docs, pii.fit_spans(docs))


def cut_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add two distinct segmentations of each text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.sample_segmentations(docs, model, k=2)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("segmentation", cut_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is a table in the
    shared checkpoint folder, so a lost executor costs one stage at most."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
