"""The text operators applied to the tables of a folder, with production parameters.

Each function takes the session and the folder that holds the tables as Parquet, and returns one
row per document with digests of the operator's output, so that runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetlens.llm import (chat_paths, decontaminate, disclosure, exact_dedup, hard_negatives, language_id,
                            license_scan, merkle, mixing, ngram_join, substring_dedup, token_counts, token_files)
from budgetlens.llm.storage import shared_folder


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def language_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, by a network trained on four fifths of the labelled ones."""
    docs = read(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, F.lit(False))
    network = language_id.fit(docs.filter(~held_out).select("text", "lang"))
    found = language_id.predict(docs, network, F.struct("doc_id", held_out.alias("held_out")))
    return found.select("row.*", "lang_pred", "score")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The documents of a mixture with twice as much long text as short, equal shares of the
    languages in both, and equal shares of the sources in each language."""
    return mixed_documents(read(spark, base, "documents")).select("doc_id", "domain", "lang", "source", "epoch")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed as in :func:`source_mixture`, with ``domain`` and ``epoch``; as many tokens as
    ``docs`` hold, none of them more than twice."""
    domain = F.when(F.length("text") >= 2000, "long").otherwise("short")
    tokens = token_counts.token_count("text", vocabulary("piece_bpe_32k.model"))
    return mixing.mix(docs.withColumn("domain", domain), ["domain", "lang", "source"],
                      {("long",): 2.0, ("short",): 1.0}, tokens, max_epochs=2, seed=1)


def token_boundaries(spark: SparkSession, base: str) -> DataFrame:
    """Where each document lies in the token files, read back from them."""
    folder = shared_folder(spark, "token-files")
    token_files.write_token_files(read(spark, base, "documents"), vocabulary("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark, folder)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of each document, by 4-word shingles and 85 percent similarity."""
    return ngram_join.near_duplicates(read(spark, base, "documents"), length=4, similarity_pct=85)


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document also stands in benchmark items, and in which."""
    found = decontaminate.find_passages(read(spark, base, "documents"), read(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    kept = substring_dedup.remove_repeats(read(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", sha256(F.col("kept_text")).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of equal texts of each document; the one with the largest doc_id stays."""
    return exact_dedup.exact_duplicates(read(spark, base, "documents"), keep="largest")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(read(spark, base, "documents"), vocabulary("piece_bpe_32k.model"))


def conversation_formats(conversations: DataFrame) -> DataFrame:
    """Formats each conversation of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as
    a chain of replies in order of ``turn``, and returns digests of what the output reads back as."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order)
    messages = conversations.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"),
                                    (number - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))
    turns, learned = F.col("turns"), F.col("texts")
    return (chat_paths.format_paths(messages)
            .select(F.col("tree_id").alias("conv_id"), chat_paths.read_turns(F.col("formatted")).alias("turns"),
                    chat_paths.read_learned(F.col("formatted"), F.col("learned")).alias("texts"),
                    F.length("formatted").cast("bigint").alias("formatted_chars"))
            .select("conv_id", F.size(turns).cast("bigint").alias("n_turns"),
                    sha256(F.array_join(F.transform(turns, lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
                    F.length(F.array_join(learned, "")).cast("bigint").alias("loss_chars"),
                    sha256(F.array_join(learned, "")).alias("loss_sha256"), "formatted_chars"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """How many identifiers each document holds, and where they and the revealing words lie."""
    found = disclosure.find_disclosures(read(spark, base, "documents"))
    names = F.array(*map(F.lit, disclosure.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def of(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    known = F.filter("spans", lambda s: s["kind"] < disclosure.KINDS.index("word"))
    return found.select("doc_id", *[of(k).alias(f"n_{name}") for k, name in enumerate(disclosure.KINDS[:-1])],
                        sha256(listed(known)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth row of ``vectors`` (``vec_id``, ``label``, ``embedding``)."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """Where each document names a license, and which licenses its phrases and notices stand for."""
    found = license_scan.find_licenses(read(spark, base, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(phrases, lambda m: m["first"])
    return found.select("doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels("matches").alias("labels"),
                        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"))


def manifest_proofs(docs: DataFrame) -> DataFrame:
    """Checks a second copy of each document's text (``text_now``) against the manifest of ``docs``,
    one tree for each language."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", "lang", merkle.row_digest(*fields, "text").alias("leaf"),
                       merkle.row_digest(*fields, "text_now").alias("leaf_now"))
    found = merkle.manifest(rows, "lang", "doc_id", F.col("leaf"))
    return (found.withColumn("folded_root", merkle.folded(F.col("row.leaf_now"), "path"))
            .select("row.doc_id", "row.leaf", "subroot", "root", merkle.digest(merkle.proof("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
