"""Keeping a review table current from deliveries of scraped review versions.

A delivery is split into monthly batches in one pass, each reduced to its latest version per
review, and written as the table's change log. A batch takes effect when it is marked as
applied, oldest first; a rerun resumes at the first unmarked one. The table is the latest
version per review over the newest snapshot and the applied batches that it doesn't cover (the
newest ``timestamp_updated`` wins, so an older or equal version changes nothing). A snapshot
lists exactly the batches it covers, whatever their months or order of arrival.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.columns import utc_day
from reviewscope.operators.versions import latest_versions
from reviewscope.plans.storage import list_children, mark, path_exists
from reviewscope.schema import REVIEW_COLUMNS, REVIEW_SCHEMA

BATCH = "batch"
ROWS_PER_FILE = 1_000_000


def month_batches(reviews: DataFrame, version: str = "timestamp_updated") -> DataFrame:
    """Tag rows with their batch key: the UTC calendar month of ``version``."""
    return reviews.withColumn(BATCH, F.date_format(utc_day(version), "yyyy-MM"))


def _log(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/log"


def _staged(spark: SparkSession, table_dir: str, delivery: str) -> str | None:
    """The folder that holds the delivery's complete split, if there is one."""
    found = [
        name for name in list_children(spark, _log(table_dir))
        if name.rpartition(".")[0] == delivery and path_exists(spark, f"{_log(table_dir)}/{name}/_SUCCESS")
    ]
    return min(found, default=None)


def stage_delivery(reviews: DataFrame, table_dir: str, delivery: str) -> list[str]:
    """Write the delivery's monthly batches to the log, unless done before; return their keys.

    ``delivery`` names the delivery: the same name means the same rows. Months are dealt
    out over tasks by size, so a month makes few files and a large one is split.
    """
    spark = reviews.sparkSession
    name = _staged(spark, table_dir, delivery)
    if name is None:
        name = f"{delivery}.{uuid.uuid4().hex[:8]}"  # what an interrupted split left stays unread
        rows = month_batches(reviews.select(*REVIEW_COLUMNS))
        others = [c for c in rows.columns if c not in ("recommendationid", BATCH)]
        best = F.max(F.struct("timestamp_updated", *[c for c in others if c != "timestamp_updated"])).alias("best")
        latest = rows.groupBy("recommendationid", BATCH).agg(best)
        latest.select("recommendationid", BATCH, *[F.col("best")[c].alias(c) for c in others]).select(*rows.columns).hint(
            "rebalance", BATCH
        ).write.partitionBy(BATCH).option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{_log(table_dir)}/{name}")
    return sorted(n.split("=", 1)[1] for n in list_children(spark, f"{_log(table_dir)}/{name}") if n.startswith(f"{BATCH}="))


def applied_batches(spark: SparkSession, table_dir: str) -> set[str]:
    """Applied batches, each as the path of its folder under the log."""
    base = f"{table_dir.rstrip('/')}/applied"
    return {f"{d}/{b}" for d in list_children(spark, base) for b in list_children(spark, f"{base}/{d}")}


def apply_batch(spark: SparkSession, table_dir: str, delivery: str, month: str, folder: str | None = None) -> None:
    """Merge one staged batch into the table; doing so again changes nothing.

    ``folder`` is the delivery's folder in the log, for callers that have looked it up already.
    """
    mark(spark, f"{table_dir.rstrip('/')}/applied/{folder or _staged(spark, table_dir, delivery)}/{BATCH}={month}")


def upsert_reviews(reviews: DataFrame, table_dir: str, delivery: str, max_batches: int | None = None) -> list[str]:
    """Apply the delivery's monthly batches oldest first, skipping those applied before.

    ``max_batches`` stops after that many new batches (a planned stop). Returns the months
    applied by this call. The table is created by its first batch.
    """
    spark = reviews.sparkSession
    months = stage_delivery(reviews, table_dir, delivery)
    folder, done = _staged(spark, table_dir, delivery), applied_batches(spark, table_dir)
    new = [m for m in months if f"{folder}/{BATCH}={m}" not in done][:max_batches]
    for month in new:
        apply_batch(spark, table_dir, delivery, month, folder)
    return new


def _newest_snapshot(spark: SparkSession, table_dir: str) -> tuple[str | None, int, set[str]]:
    """(rows, number, covered batches) of the newest complete snapshot."""
    base = f"{table_dir.rstrip('/')}/snapshot"
    for name in sorted(list_children(spark, base), reverse=True):
        if path_exists(spark, f"{base}/{name}/covers/_SUCCESS"):
            covers = {r[0] for r in spark.read.parquet(f"{base}/{name}/covers").collect()}
            return f"{base}/{name}/rows", int(name.partition("-")[0]), covers
    return None, 0, set()


def _merged(spark: SparkSession, table_dir: str, snapshot: str | None, batches: set[str]) -> DataFrame:
    paths = [snapshot] * (snapshot is not None) + [f"{_log(table_dir)}/{b}" for b in sorted(batches)]
    if not paths:
        return spark.createDataFrame([], REVIEW_SCHEMA)
    rows = spark.read.schema(REVIEW_SCHEMA).parquet(*paths)
    return rows if len(paths) == 1 else latest_versions(rows)  # a snapshot, like a batch, has each review once


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of the applied batches: one row per review, its latest version."""
    snapshot, _, covered = _newest_snapshot(spark, table_dir)
    return _merged(spark, table_dir, snapshot, applied_batches(spark, table_dir) - covered)


def compact(spark: SparkSession, table_dir: str) -> str | None:
    """Write the current table as a new snapshot; return the path of its rows.

    The batches to cover are chosen first and written last, which completes the snapshot; one
    applied meanwhile is read from the log as before.
    """
    done = applied_batches(spark, table_dir)
    snapshot, number, covered = _newest_snapshot(spark, table_dir)
    if done <= covered:
        return snapshot
    path = f"{table_dir.rstrip('/')}/snapshot/{number + 1:08d}-{uuid.uuid4().hex[:8]}"
    _merged(spark, table_dir, snapshot, done - covered).write.parquet(f"{path}/rows")
    spark.createDataFrame([(b,) for b in sorted(done | covered)], "batch string").coalesce(1).write.parquet(f"{path}/covers")
    return f"{path}/rows"
