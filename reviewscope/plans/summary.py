"""A per-game summary kept current from deliveries of scraped review versions.

The summary is stored as a chain of steps, one for each delivery. A step holds the versions that
the delivery brought and that are newer than those known before, each with what the replaced
version had contributed, and the whole summary after it (a row per game). So a delivery only
adds and withdraws contributions; no earlier review is counted again. A step takes effect when it
is marked as applied, and a stopped job resumes with the first delivery that has no such mark.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.versions import latest_versions
from reviewscope.plans.storage import list_children, mark

KEY, VERSION = "recommendationid", "timestamp_updated"
COUNTS = ("review_count", "positive_reviews", "negative_reviews", "playtime_minutes")
VERSIONS = f"{KEY} long, {VERSION} long, appid int, " + ", ".join(f"{c} long" for c in COUNTS)
SUMMARY = "appid int, " + ", ".join(f"{c} long" for c in COUNTS)
MERGED = "merged"  # ends the names of steps that hold all versions, not only new ones


def contributions(reviews: DataFrame) -> DataFrame:
    """What each review's latest version adds to the summary of its game."""
    one = lambda vote: F.when(F.col("voted_up") == vote, 1).otherwise(0)
    minutes = F.greatest(F.coalesce("author_playtime_at_review", F.lit(0)), F.lit(0))
    latest = latest_versions(reviews.select(KEY, VERSION, "appid", "voted_up", "author_playtime_at_review"))
    counts = [c.cast("long").alias(name) for c, name in zip((F.lit(1), one(1), one(0), minutes), COUNTS)]
    return latest.select(KEY, VERSION, F.col("appid").cast("int").alias("appid"), *counts)


def _steps(spark: SparkSession, folder: str) -> list[str]:
    """Applied steps in order, each named <number>.<delivery>.<id>."""
    return list_children(spark, f"{folder}/applied")


def _known(spark: SparkSession, folder: str, steps: list[str]) -> DataFrame:
    """All versions that count or counted since the newest merged step; of a review, the newest counts."""
    last = max((k for k, s in enumerate(steps) if s.endswith(MERGED)), default=0)
    paths = [f"{folder}/steps/{s}/versions" for s in steps[last:]]
    return spark.read.schema(VERSIONS).parquet(*paths) if paths else spark.createDataFrame([], VERSIONS)


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per game with reviews, after all applied deliveries."""
    steps = _steps(spark, folder)
    if not steps:
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).parquet(f"{folder}/steps/{steps[-1]}/summary")


def apply_delivery(reviews: DataFrame, folder: str, delivery: str) -> bool:
    """Bring the summary in ``folder`` up to date with one delivery; False if it was applied before.

    Versions older than, or equal to, the known one change nothing, so deliveries may come in
    any order and overlap. One writer at a time.
    """
    spark = reviews.sparkSession
    steps = _steps(spark, folder)
    if any(s.split(".")[1] == delivery for s in steps):
        return False
    name = f"{len(steps):08d}.{delivery}.{uuid.uuid4().hex[:8]}"
    new = contributions(reviews)
    # Spark sends a small delivery's keys to the known versions instead of moving those.
    known = latest_versions(_known(spark, folder, steps).join(new.select(KEY), KEY, "left_semi"))
    before = known.select(KEY, *[F.col(c).alias(f"old_{c}") for c in (VERSION, "appid", *COUNTS)])
    newer = F.col(f"old_{VERSION}").isNull() | (F.col(VERSION) > F.col(f"old_{VERSION}"))
    new.join(before, KEY, "left").where(newer).drop(f"old_{VERSION}").write.parquet(f"{folder}/steps/{name}/versions")

    taken = spark.read.parquet(f"{folder}/steps/{name}/versions")
    withdrawn = taken.select(F.col("old_appid").alias("appid"), *[(-F.col(f"old_{c}")).alias(c) for c in COUNTS])
    changes = taken.select("appid", *COUNTS).unionAll(withdrawn).unionAll(read_summary(spark, folder)).where("appid is not null")
    summary = changes.groupBy("appid").agg(*[F.sum(c).alias(c) for c in COUNTS]).where("review_count > 0")
    summary.write.parquet(f"{folder}/steps/{name}/summary")
    mark(spark, f"{folder}/applied/{name}")
    return True


def apply_deliveries(deliveries: Mapping[str, DataFrame], folder: str, most: int | None = None) -> list[str]:
    """Apply the deliveries in turn, skipping those applied before; stop after ``most`` new ones."""
    applied: list[str] = []
    for name, reviews in deliveries.items():
        if most is not None and len(applied) == most:
            break
        if apply_delivery(reviews, folder, name):
            applied.append(name)
    return applied


def merge_versions(spark: SparkSession, folder: str) -> None:
    """Write the newest version of every review into one step, so that later deliveries read no others."""
    steps = _steps(spark, folder)
    if not steps or steps[-1].endswith(MERGED):
        return
    name = f"{len(steps):08d}.{uuid.uuid4().hex[:8]}.{MERGED}"
    latest_versions(_known(spark, folder, steps)).write.parquet(f"{folder}/steps/{name}/versions")
    read_summary(spark, folder).write.parquet(f"{folder}/steps/{name}/summary")
    mark(spark, f"{folder}/applied/{name}")


GAME_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT recommendationid, appid, voted_up, author_playtime_at_review AS m FROM reviews r
  WHERE timestamp_updated = (SELECT max(timestamp_updated) FROM reviews x WHERE x.recommendationid = r.recommendationid))
SELECT appid, count(*) AS review_count, count(*) FILTER (voted_up = 1) AS positive_reviews, count(*) FILTER (voted_up = 0) AS negative_reviews,
  sum(greatest(coalesce(m, 0), 0))::BIGINT AS playtime_minutes
FROM l WHERE appid IS NOT NULL GROUP BY appid
"""
