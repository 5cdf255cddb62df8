"""Corpus jobs: each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm import (
    collocations,
    language_model,
    languages,
    licenses,
    mixing,
    near_duplicates,
    packing,
    repeated_passages,
    vector_search,
)
from questlog.sources.workspace import materialise


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(documents(spark, data_dir))
    listed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    packed = packing.pack(materialise(spark, listed, "token-pieces"))
    return packed.withColumn("length", F.col("length").cast("long"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1 and 2 in turn."""
    docs = documents(spark, data_dir).select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    whole = vector_search.quantised(vectors, 256, "vec_id", "embedding")
    return vector_search.top_k(whole.where(F.col("vec_id") % 50 == 0), whole, k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.component_members(documents(spark, data_dir))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    profiles = languages.language_profiles(docs.where(~F.col("held_out")))
    return languages.identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a backoff model, of up to three words, of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = language_model.score_texts(documents(spark, data_dir), ~held_out)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def find_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices, headers and full texts in all documents, and where they stand."""
    return licenses.find_licenses(documents(spark, data_dir))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of 20 words or more seen before, and a digest of the others."""
    found = repeated_passages.without_repeats(documents(spark, data_dir))
    return found.select("doc_id", "n_words", F.col("n_repeated").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most unlike chance."""
    return collocations.collocations(documents(spark, data_dir))
