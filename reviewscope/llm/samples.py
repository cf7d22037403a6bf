"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int = 5) -> Column:
    """The fold of a row by its key's text; fold 0 is held out of all fitting."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, label, fold) of at most ``rows`` labelled documents outside fold 0.

    The rows with the smallest key hashes are taken, so the sample does not depend on how
    the tables are stored. Rows without a label or key are left out; of repeated labels, the
    largest counts. Its size bound makes the sample safe to broadcast.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & (fold(key) != 0))
        .groupBy(key).agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64(key), key).limit(rows)
    )
    return docs.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), key).withColumn("fold", fold(key))
