"""Prepares a document table for training: filters, deduplicates, decontaminates and packs it.

Each stage takes all rows that the one before it kept. ``run`` writes every stage's result to
the shared folder named by spark.checkpoint.dir, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm import decontamination, fertility, lines, packing, queries, simhash
from reviewscope.session import work_path


ROW = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own content, led by their id, so that null and repeated ids are told apart."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in docs.columns]
    own = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 20, "0")
    return docs.withColumn(ROW, F.concat(own, F.lit("-"), F.md5(F.concat_ws("\x1f", *values))))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed = _keyed(docs)
    verdict = fertility.fertility_rules(keyed, fertility.vocabulary_path(), key=ROW)
    return keyed.join(verdict.where("kept").select(ROW), ROW, "left_semi").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    return lines.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once if its row repeats."""
    keyed = _keyed(docs)
    first = simhash.near_duplicates(keyed, shingle=4, max_bits=4, key=ROW).where(F.col(ROW) == F.col("component_id"))
    return keyed.join(first.select(ROW).distinct(), ROW, "left_semi").dropDuplicates([ROW]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 tokens, with their ids."""
    return packing.pack_documents(docs, queries.vocabulary())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "-"), unique=True)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
