"""Each text operator applied to the tables of a folder, with production parameters.

The folder holds ``documents``, ``benchmark``, ``labels``, ``conversations`` and ``pages`` as Parquet;
tokenizer files lie in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm import (
    chat, decontamination, extraction, fertility, lines, packing, quality, samples, simhash, surrogates, token_files, toxicity,
)
from reviewscope.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_fertility_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts, measures and verdict under the quality rules."""
    return fertility.fertility_rules(_table(spark, folder, "documents"), fertility.vocabulary_path())


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", (samples.fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; toxic from 0.5 on."""
    docs = _table(spark, folder, "documents")
    return _scored(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, folder, "labels"))), 0.5)


def run_private_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates in place of its private data.

    The key is a secret; without one given, the environment variable SURROGATE_KEY must hold it.
    """
    key = key or os.environ["SURROGATE_KEY"]
    return surrogates.replace_private_data(_table(spark, folder, "documents"), key).select("doc_id", "text", "n_replaced")


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage that a document holds, with its edits and place."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document it is linked to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The numbers of all lines that repeat an earlier line, by document."""
    return lines.repeated_lines(_table(spark, folder, "documents"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; worth keeping from 0.3 on."""
    docs = _table(spark, folder, "documents")
    return _scored(quality.score_quality(docs, quality.fit_quality(docs, _table(spark, folder, "labels"))), 0.3)


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as compressed token files and read back."""
    path = work_path(spark, "token-files", unique=True)
    token_files.write_token_files(_table(spark, folder, "documents"), path, vocabulary())
    return token_files.read_token_files(spark, path, with_ids=False)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, a row for each piece."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), vocabulary(), with_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def run_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all conversations as formatted for training."""
    return conversation_digests(_table(spark, folder, "conversations"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, with digests read back from the result."""
    out = chat.format_conversations(chat.linear_threads(rows))
    read = out.select(F.col("tree").alias("conv_id"), chat.read_turns(F.col("text"), F.col("loss_mask")).alias("t"), F.length("text").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("t", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("t", lambda t: t["loss"]), lambda t: t["text"]), "")
    return read.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )


def run_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    found = extraction.extract_text(_table(spark, folder, "pages"), extraction.fit_extractor(spark))
    return found.withColumn("n_chars", F.length("text").cast("long"))
