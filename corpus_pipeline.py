"""Preparing a training corpus: from raw documents to packed sequences.

The stages run one after another, each on all that the one before kept: toxic documents go, then
those in no known language, then all but one of each group of near duplicates; long strings that are
left more than once are cut out of the texts, and the rest is tokenised and packed. Every stage
takes (spark, docs, base_dir) and gives a DataFrame; all but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.llm import bpe, language_id, packing, simhash, suffix_dedup, toxicity
from sokoflow.llm.documents import read_documents
from sokoflow.plans.materialize import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents that a classifier learned from ``labels`` finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_outside_fold(spark, base_dir))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents that lie far from every language, or have no letter."""
    return language_id.drop_unknown_language(docs, language_id.train(docs.select("text", "lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without the long strings that occur more than once; ``n_chars`` follows the text."""
    cut = suffix_dedup.remove_repeated(docs)
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each tokenised document goes in sequences of equal length."""
    return packing.pack(docs, bpe.read_tokenizer(bpe.default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder and read again."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
