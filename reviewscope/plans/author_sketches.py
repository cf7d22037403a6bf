"""Distinct authors of a game in any range of days, from stored sketches.

Each batch of reviews leaves one small HyperLogLog sketch per game and day. Sketches merge, so any
range of days, and any number of batches, is answered without the reviews; an author
active on many days counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.columns import utc_day

PRECISION = 14  # 2 ** 14 registers at most: a standard error of 0.8%; small sets take few bytes


def add_reviews(reviews: DataFrame, folder: str) -> None:
    """Store the sketches of a batch of reviews; each batch is added once."""
    day = utc_day("timestamp_created").alias("day")
    authors = F.hll_sketch_agg("author_steamid", PRECISION).alias("authors")
    rows = reviews.where("appid is not null").groupBy(F.col("appid").cast("int").alias("appid"), day)
    rows.agg(F.count("*").alias("reviews"), authors).write.parquet(f"{folder}/batch={uuid.uuid4().hex}")


def _sketches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("appid int, day date, reviews long, authors binary, batch string").parquet(folder)


def _merged() -> Column:
    return F.hll_union_agg("authors", F.lit(True))


def authors_between(spark: SparkSession, folder: str, first: str, last: str) -> DataFrame:
    """(appid, review_count, authors) for the days from ``first`` to ``last``, both included (YYYY-MM-DD)."""
    days = _sketches(spark, folder).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("appid").agg(F.sum("reviews").alias("review_count"), F.hll_sketch_estimate(_merged()).alias("authors"))


def monthly_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's reviews and authors per month, and its authors in the twelve months that end with it."""
    month = F.trunc("day", "MM").alias("month")
    months = _sketches(spark, folder).groupBy("appid", month).agg(F.sum("reviews").alias("review_count"), _merged().alias("authors"))
    # A month counts in itself and the next eleven; only months with reviews have a row.
    reach = months.select("appid", F.explode(F.expr("sequence(month, add_months(month, 11), interval 1 month)")).alias("month"), "authors")
    years = reach.groupBy("appid", "month").agg(F.hll_sketch_estimate(_merged()).alias("year_authors"))
    return months.join(years, ["appid", "month"]).select("appid", "month", "review_count", F.hll_sketch_estimate("authors").alias("month_authors"), "year_authors")
