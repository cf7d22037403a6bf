"""Sentiment over time, language mix per game, playtime spread and changed verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


from reviewscope.functions.columns import is_clean, utc_week_start

_CLEAN = (
    "author_playtime_at_review IS NOT NULL AND author_playtime_at_review >= 0 "
    "AND voted_up IS NOT NULL AND voted_up < 2 AND appid IS NOT NULL"
)

# Positive share per game and ISO week (Monday start, UTC) of creation, clean rows flagged 0/1.
WEEKLY_SENTIMENT_TREND_SQL = f"""
SELECT appid, CAST(date_trunc('week', to_timestamp(timestamp_created) AT TIME ZONE 'UTC') AS DATE) AS week,
       count(*) AS review_count, count(*) FILTER (WHERE voted_up = 1) AS positive_reviews,
       count(*) FILTER (WHERE voted_up = 1) / count(*) AS positive_share
FROM reviews WHERE {_CLEAN} AND voted_up IN (0, 1) GROUP BY 1, 2
"""

# Rows per (appid, language) and their share of the game's rows, uncleaned, known appids.
LANGUAGE_SHARE_BY_GAME_SQL = """
WITH c AS (SELECT appid, language, count(*) AS review_count FROM reviews WHERE appid IS NOT NULL GROUP BY 1, 2)
SELECT appid, language, review_count, review_count / sum(review_count) OVER (PARTITION BY appid) AS share FROM c
"""

# Reviews seen in more than one version whose flag differs between the first and latest version.
CHANGED_VERDICTS_BY_GAME_SQL = """
WITH v AS (
  SELECT recommendationid, arg_min_null(voted_up, timestamp_updated) AS first_vote,
         arg_max_null(voted_up, timestamp_updated) AS last_vote, arg_max_null(appid, timestamp_updated) AS appid,
         count(DISTINCT timestamp_updated) AS versions
  FROM reviews GROUP BY recommendationid)
SELECT appid, count(*) AS revised_reviews,
       count(*) FILTER (WHERE first_vote IS DISTINCT FROM last_vote) AS changed_verdicts,
       count(*) FILTER (WHERE first_vote = 0 AND last_vote = 1) AS turned_positive,
       count(*) FILTER (WHERE first_vote = 1 AND last_vote = 0) AS turned_negative
FROM v WHERE versions >= 2 GROUP BY appid
"""


def weekly_sentiment_trend(reviews: DataFrame) -> DataFrame:
    """Positive share per game per ISO week of creation (Monday start, UTC, in any session time zone)."""
    week = utc_week_start("timestamp_created")
    return (
        reviews.filter(is_clean() & F.col("voted_up").isin(0, 1))
        .groupBy("appid", week.alias("week"))
        .agg(F.count(F.lit(1)).alias("review_count"), F.count_if(F.col("voted_up") == 1).alias("positive_reviews"))
        .withColumn("positive_share", F.col("positive_reviews") / F.col("review_count"))
    )


def language_share_by_game(reviews: DataFrame) -> DataFrame:
    """Rows per (appid, exact language) and their share of the game's rows.

    The share's window runs over the aggregated (game, language) table - at most a
    few dozen rows per game - not over reviews.
    """
    counts = (
        reviews.filter(F.col("appid").isNotNull())
        .groupBy("appid", "language")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    total = F.sum("review_count").over(Window.partitionBy("appid"))
    return counts.withColumn("share", F.col("review_count") / total)


def playtime_quartiles_by_game(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketched quartiles of playtime at review (minutes) per game over clean rows.

    Playtimes have too many distinct values for an exact per-value counter on a hot
    game, so a bounded-memory quantile sketch is used (rank error 1/accuracy).
    """
    q = F.percentile_approx("author_playtime_at_review", [0.25, 0.5, 0.75], accuracy)
    return (
        reviews.filter(is_clean())
        .groupBy("appid")
        .agg(F.count(F.lit(1)).alias("review_count"), q.alias("_q"))
        .select(
            "appid",
            "review_count",
            F.col("_q")[0].alias("p25_minutes"),
            F.col("_q")[1].alias("p50_minutes"),
            F.col("_q")[2].alias("p75_minutes"),
        )
    )


def changed_verdicts_by_game(reviews: DataFrame) -> DataFrame:
    """Per game: reviews re-scraped in several versions, and how many changed their verdict.

    One aggregation per review id (first and latest flag by ``timestamp_updated``,
    combined map-side), then one per game over that much smaller table.
    """
    ts = F.col("timestamp_updated")
    per_review = reviews.groupBy("recommendationid").agg(
        F.min_by("voted_up", ts).alias("first_vote"),
        F.max_by("voted_up", ts).alias("last_vote"),
        F.max_by("appid", ts).alias("appid"),
        F.count_distinct(ts).alias("versions"),
    )
    first, last = F.col("first_vote"), F.col("last_vote")
    return (
        per_review.filter(F.col("versions") >= 2)
        .groupBy("appid")
        .agg(
            F.count(F.lit(1)).alias("revised_reviews"),
            F.count_if(~first.eqNullSafe(last)).alias("changed_verdicts"),
            F.count_if((first == 0) & (last == 1)).alias("turned_positive"),
            F.count_if((first == 1) & (last == 0)).alias("turned_negative"),
        )
    )


# Positive share per game for reviews written during early access and after, clean rows flagged 0/1.
EARLY_ACCESS_SENTIMENT_SQL = f"""
SELECT appid, written_during_early_access, count(*) AS review_count,
       count(*) FILTER (WHERE voted_up = 1) AS positive_reviews,
       count(*) FILTER (WHERE voted_up = 1) / count(*) AS positive_share
FROM reviews WHERE {_CLEAN} AND voted_up IN (0, 1) GROUP BY 1, 2
"""

# Reader reactions by review-length band (band b holds lengths 2^b to 2^(b+1) - 1), per flag.
HELPFULNESS_BY_LENGTH_SQL = """
SELECT CAST(floor(log2(length(review))) AS INTEGER) AS length_band, voted_up,
       count(*) AS review_count, avg(votes_up) AS mean_votes_up, avg(votes_funny) AS mean_votes_funny,
       avg(weighted_vote_score) AS mean_weighted_vote_score
FROM reviews WHERE voted_up IN (0, 1) AND length(review) >= 1 GROUP BY 1, 2
"""


def early_access_sentiment(reviews: DataFrame) -> DataFrame:
    """Positive share per game, split by whether the review was written in early access."""
    return (
        reviews.filter(is_clean() & F.col("voted_up").isin(0, 1))
        .groupBy("appid", "written_during_early_access")
        .agg(F.count(F.lit(1)).alias("review_count"), F.count_if(F.col("voted_up") == 1).alias("positive_reviews"))
        .withColumn("positive_share", F.col("positive_reviews") / F.col("review_count"))
    )


def helpfulness_by_length(reviews: DataFrame) -> DataFrame:
    """Mean reader reactions per power-of-two length band and flag (flags 0 and 1, non-empty text).

    Answers whether longer reviews collect more helpful and funny votes; the bands
    keep the output to a few dozen rows whatever the input size.
    """
    length = F.length("review")
    return (
        reviews.filter(F.col("voted_up").isin(0, 1) & (length >= 1))
        .groupBy(F.floor(F.log2(length.cast("double"))).cast("int").alias("length_band"), "voted_up")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("votes_up").alias("mean_votes_up"),
            F.avg("votes_funny").alias("mean_votes_funny"),
            F.avg("weighted_vote_score").alias("mean_weighted_vote_score"),
        )
    )
