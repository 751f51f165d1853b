"""The operators of this package applied to a folder of tables, ``f(spark, tables_dir)``.

Each job runs one operator with its production parameters over its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflows.llm import byte_bpe, embedding_dedup, language_crf, minmax_dedup, personal_data, quality_outliers, repeated_windows, sharding, source_mixing, token_store, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and duplicate groups of all embeddings."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return minmax_dedup.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents replicated so that sources weigh by the square root of their size."""
    docs = _table(spark, tables_dir, "documents")
    return source_mixing.mix_sources(docs, source_mixing.tempered_weights(source_mixing.source_bytes(docs)))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into eight shards.

    ``law`` names what holds for the shards: their row counts are at most one apart.
    """
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(_table(spark, tables_dir, "documents"), shards=8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into shard files, then report each document as read from them."""
    docs = _table(spark, tables_dir, "documents")
    manifest = token_store.write_token_store(docs, _vocabulary("byte_bpe_50k.json"))
    return token_store.read_token_store(manifest).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def byte_bpe_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and report a digest of both."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_tokens(encoded.drop("text"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte windows that occur elsewhere."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return repeated_windows.remove_repeated_windows(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of all documents and whether each is good enough to keep."""
    return quality_outliers.judge_quality(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, by a model that has seen none of the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    model = language_crf.train_language_model(*language_crf.sample_by_language(docs.where(~held_out)))
    return language_crf.identify_languages(docs, model).select("doc_id", held_out, "lang_pred", "score", "words")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts and a digest of pattern matches, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    tagger = personal_data.train_tagger(personal_data.sample_texts(docs))
    found = personal_data.personal_data_spans(docs.select("doc_id", "text"), tagger)
    base = F.filter("personal_data", lambda x: x["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda x: x["kind"] == kind))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    return found.select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, by a lexicon learned from labels of two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.learn_toxicity(*toxicity.sample_labelled(docs, _table(spark, tables_dir, "labels").where(~held_out)))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted, "terms")
