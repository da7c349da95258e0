"""Prepares a corpus for training: from a table of documents to token files.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before it
kept, and the folder with the other tables; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from budgetlens.llm import decontaminate, language_id, ngram_join, queries, token_files
from budgetlens.llm.storage import shared_folder, stored


def identified(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents in no recognised language."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def distinct(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents with benchmark passages on 5 percent of their words or more."""
    return decontaminate.remove_passages(docs, queries.read(spark, base, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Chooses documents by the target weights; a scarce source can be there twice."""
    return queries.mixed_documents(docs).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Writes the token files and returns each document's ids and place, read back from them."""
    folder = shared_folder(spark, "token-files")
    token_files.write_token_files(docs, queries.vocabulary("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark, folder, with_ids=True)


STAGES = [
    ("language", identified),
    ("near duplicates", distinct),
    ("benchmark passages", decontaminated),
    ("mixture", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``base``; each reads what the last wrote."""
    docs = queries.read(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
