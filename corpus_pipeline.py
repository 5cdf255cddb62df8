"""From raw documents to packed training sequences, in stages that each write their result.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm import languages, mixing, near_duplicates, packing
from questlog.sources.workspace import materialise

# Below this likeness to every known language a text is no prose in any of them.
LEAST_SCORE = 0.25


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one named ``document``, so that no column a stage adds can replace one of them."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language among the labelled ones."""
    # The text goes to the Python workers once, beside the other columns.
    others = whole_row(docs.select(*(f"`{name}`" for name in docs.columns if name != "text")))
    labelled = languages.identify(docs.select("text", others), languages.language_profiles(docs))
    known = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_SCORE)
    return labelled.where(known).select(*(F.col("text") if name == "text" else F.col("document").getField(name).alias(name) for name in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates, and those without an id."""
    members = near_duplicates.component_members(docs)
    first = members.where("component_id = doc_id").select("doc_id").distinct()
    kept = docs.select("doc_id", "text", whole_row(docs)).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select("document.*").union(docs.where("doc_id is null"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 3, 1 and 2 in turn and half as many words again are taken."""
    rows = docs.select("doc_id", "source", mixing.word_count("text").alias("size"), whole_row(docs))
    mixed = mixing.mix_sources(rows, weights=(3, 1, 2), share=1.5)
    return mixing.repeated(mixed, ["document"]).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay out the documents' tokens in sequences of 2,048: one row, with its token ids, for each piece of a document.

    ``packing.sequences`` joins the rows of a sequence.
    """
    return packing.pack(materialise(spark, packing.token_pieces(docs), "token-pieces"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each to what the one before it wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialise(spark, stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
