"""Prepare a corpus for training: filter, remove near duplicates, mask, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before has
kept, and returns a DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeflows.llm import byte_bpe, minmax_dedup, personal_data, quality_outliers, source_mixing
from lakeflows.session import new_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or lie far from their language and source."""
    good = quality_outliers.judge_quality(docs).where("kept").select("doc_id")
    return docs.join(good, "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates."""
    first = minmax_dedup.near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    tagger = personal_data.train_tagger(personal_data.sample_texts(docs))
    return personal_data.mask_personal_data(docs, tagger)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate documents so that sources weigh by the square root of their size, in random order."""
    return source_mixing.mix_sources(docs, source_mixing.tempered_weights(source_mixing.source_bytes(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = new_output_dir(spark, stage.__name__)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
