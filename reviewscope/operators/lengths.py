"""Review-length projections, histograms by sentiment and length statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


from reviewscope.functions.columns import sentiment_label, text_length

REVIEW_LENGTHS_SQL = "SELECT appid, voted_up, CAST(length(review) AS INTEGER) AS review_length FROM reviews"
LENGTH_HISTOGRAM_POSITIVE_SQL = """
SELECT CAST(length(review) AS INTEGER) AS review_length, count(*) AS positive_reviews
FROM reviews WHERE voted_up = 1 GROUP BY 1
"""
LENGTH_HISTOGRAM_NEGATIVE_SQL = """
SELECT CAST(length(review) AS INTEGER) AS review_length, count(*) AS negative_reviews
FROM reviews WHERE voted_up = 0 GROUP BY 1
"""
LENGTH_REPORT_SQL = """
SELECT CASE voted_up WHEN 1 THEN 'positive' ELSE 'negative' END AS sentiment,
       CAST(length(review) AS INTEGER) AS review_length, count(*) AS review_count
FROM reviews WHERE voted_up IN (0, 1) GROUP BY 1, 2
"""
TOP_REVIEW_LENGTHS_SQL = """
SELECT CAST(length(review) AS INTEGER) AS review_length, count(*) AS review_count
FROM reviews WHERE voted_up = 1 GROUP BY 1
ORDER BY review_count DESC, review_length ASC NULLS FIRST LIMIT 25
"""
JOIN_LENGTH_HISTOGRAMS_SQL = f"""
SELECT p.review_length, p.positive_reviews, n.review_length AS review_length_n, n.negative_reviews
FROM ({LENGTH_HISTOGRAM_POSITIVE_SQL}) p JOIN ({LENGTH_HISTOGRAM_NEGATIVE_SQL}) n
  ON p.review_length = n.review_length
"""
UNION_LENGTH_HISTOGRAMS_SQL = f"""
SELECT review_length, positive_reviews, CAST(NULL AS BIGINT) AS negative_reviews
FROM ({LENGTH_HISTOGRAM_POSITIVE_SQL}) p
UNION ALL
SELECT review_length, CAST(NULL AS BIGINT), negative_reviews FROM ({LENGTH_HISTOGRAM_NEGATIVE_SQL}) n
"""
LENGTH_STATS_BY_SENTIMENT_SQL = """
SELECT CASE voted_up WHEN 1 THEN 'positive' ELSE 'negative' END AS sentiment,
       count(*) AS review_count, avg(length(review)) AS mean_length,
       stddev_samp(length(review)) AS stddev_length,
       CAST(min(length(review)) AS INTEGER) AS min_length,
       CAST(quantile_disc(length(review), 0.25) AS INTEGER) AS p25,
       CAST(quantile_disc(length(review), 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(length(review), 0.75) AS INTEGER) AS p75,
       CAST(max(length(review)) AS INTEGER) AS max_length
FROM reviews WHERE voted_up IN (0, 1) AND review IS NOT NULL GROUP BY 1
"""


def review_lengths(reviews: DataFrame) -> DataFrame:
    """Text-free projection: (appid, voted_up, review_length); every row kept."""
    return reviews.select("appid", "voted_up", text_length("review").alias("review_length"))


def length_histogram(reviews: DataFrame, voted_up: int = 1, count_name: str | None = None) -> DataFrame:
    """Rows per exact review length among rows flagged ``voted_up``; NULL length is a row."""
    name = count_name or ("positive_reviews" if voted_up == 1 else "negative_reviews")
    return (
        reviews.filter(F.col("voted_up") == F.lit(voted_up))
        .groupBy(text_length("review").alias("review_length"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def length_histogram_positive(reviews: DataFrame) -> DataFrame:
    return length_histogram(reviews, 1)


def length_histogram_negative(reviews: DataFrame) -> DataFrame:
    return length_histogram(reviews, 0)


def length_report_counts(reviews: DataFrame) -> DataFrame:
    """(sentiment, review_length, review_count) for flags 1 and 0 in one aggregation."""
    return (
        reviews.filter(F.col("voted_up").isin(0, 1))
        .groupBy(sentiment_label().alias("sentiment"), text_length("review").alias("review_length"))
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def split_histograms(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The positive and the negative histogram out of ``length_report_counts``."""
    positive, negative = (
        counts.filter(F.col("sentiment") == name).select("review_length", F.col("review_count").alias(f"{name}_reviews"))
        for name in ("positive", "negative")
    )
    return positive, negative


def top_review_lengths(reviews: DataFrame, voted_up: int = 1, k: int = 25) -> DataFrame:
    """The ``k`` most common lengths for one flag, ties by length ascending, NULL first."""
    return (
        length_histogram(reviews, voted_up, "review_count")
        .orderBy(F.desc("review_count"), F.col("review_length").asc_nulls_first())
        .limit(k)
    )


def sort_by_length(histogram: DataFrame) -> DataFrame:
    """Full ascending sort on ``review_length`` with NULL first (range-partitioned)."""
    return histogram.orderBy(F.col("review_length").asc_nulls_first())


def join_length_histograms(pos: DataFrame, neg: DataFrame) -> DataFrame:
    """Inner equi-join on length, keeping both key columns; NULL lengths never match."""
    n = neg.withColumnRenamed("review_length", "review_length_n")
    return pos.join(n, pos["review_length"] == n["review_length_n"], "inner").select(
        "review_length", "positive_reviews", "review_length_n", "negative_reviews"
    )


def union_length_histograms(pos: DataFrame, neg: DataFrame) -> DataFrame:
    """UNION ALL by name, the missing count column padded with NULL."""
    return pos.unionByName(neg, allowMissingColumns=True).select(
        "review_length", "positive_reviews", "negative_reviews"
    )


def quartile(column: str, p: float) -> Column:
    """Exact lower quartile-style percentile: the smallest v with a share >= p at or below v."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {column})")


def length_statistics(column: str = "review_length", with_quartiles: bool = True) -> list[Column]:
    """Aggregates: count, mean, sample stddev, min, exact quartiles, max of ``column``."""
    c = F.col(column)
    aggs = [
        F.count(c).alias("review_count"),
        F.avg(c).alias("mean_length"),
        F.stddev_samp(c).alias("stddev_length"),
        F.min(c).cast("int").alias("min_length"),
    ]
    if with_quartiles:
        aggs += [quartile(column, p).cast("int").alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    aggs.append(F.max(c).cast("int").alias("max_length"))
    return aggs


def length_stats_by_sentiment(reviews: DataFrame) -> DataFrame:
    """Length statistics with exact quartiles for positive and for negative reviews."""
    return (
        reviews.filter(F.col("voted_up").isin(0, 1) & F.col("review").isNotNull())
        .select(sentiment_label().alias("sentiment"), text_length("review").alias("review_length"))
        .groupBy("sentiment")
        .agg(*length_statistics())
    )
