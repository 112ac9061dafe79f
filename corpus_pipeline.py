"""Cleaning and packing of a text corpus, stage by stage.

The corpus (doc_id, text, lang, source, n_chars) loses its toxic documents,
those whose language isn't the one they are filed under, and all but one
document of each group of near-duplicates. What is left is packed into
training sequences. Every stage is written as Parquet and read again before the
next one, so each works on exactly what its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm import language, near_texts, packing, toxicity
from retainly.llm.common import corpus_table, stored, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    scored = docs.select(F.struct("*").alias("doc"), toxicity.score(
        F.col("text"), toxicity.learnt(spark, sf_dir)).alias("found"))
    return scored.where(F.col("found.score") < toxicity.THRESHOLD).select("doc.*")


def drop_misfiled(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text has a language; reject those that are clearly in
    another one than the column ``lang`` says. A null ``lang`` accepts any language."""
    named = docs.select(F.struct("*").alias("doc"), language.identify(
        F.col("text"), language.learnt(spark, sf_dir)).alias("found"))
    misfiled = ((F.col("found.lang") != F.col("doc.lang")) & (F.col("found.score") >= language.SURE))
    return named.where((F.col("found.lang") != language.UNDETERMINED)
                       & ~F.coalesce(misfiled, F.lit(False))).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return near_texts.keep_one(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences along the space-filling curve."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_misfiled),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
