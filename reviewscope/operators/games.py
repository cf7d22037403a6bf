"""Per-game counts, playtime summaries and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


from reviewscope.functions.columns import is_clean, minutes_to_hours
from reviewscope.operators.cleaning import clean_reviews, filter_min_reviews

_CLEAN = (
    "author_playtime_at_review IS NOT NULL AND author_playtime_at_review >= 0 "
    "AND voted_up IS NOT NULL AND voted_up < 2 AND appid IS NOT NULL"
)

# Rows per exact title on the uncleaned table (NULL is a group).
COUNT_BY_GAME_SQL = "SELECT game, count(*) AS count FROM reviews GROUP BY game"

# The k = 15 most frequent titles, ties by title with NULL first.
TOP_GAMES_BY_ROWS_SQL = (
    "SELECT game, count(*) AS count FROM reviews GROUP BY game "
    "ORDER BY count DESC, game ASC NULLS FIRST LIMIT 15"
)

# Mean playtime at review (hours) and non-NULL review ids per (appid, game), clean rows.
_PLAYTIME_BY_GAME = f"""
SELECT appid, game, avg(author_playtime_at_review) / 60.0 AS avg_playtime_hours,
       count(recommendationid) AS review_count
FROM reviews WHERE {_CLEAN} GROUP BY appid, game
"""
PLAYTIME_BY_GAME_SQL = _PLAYTIME_BY_GAME

# The same mean in minutes and in hours.
PLAYTIME_MINUTES_HOURS_SQL = f"""
SELECT appid, game, avg(author_playtime_at_review) AS avg_playtime_minutes,
       avg(author_playtime_at_review) / 60.0 AS avg_playtime_hours
FROM reviews WHERE {_CLEAN} GROUP BY appid, game
"""

# Leaderboards over games with at least 1000 counted reviews, k = 30.
TOP_GAMES_BY_PLAYTIME_SQL = f"""
SELECT * FROM ({_PLAYTIME_BY_GAME}) s WHERE review_count >= 1000
ORDER BY avg_playtime_hours DESC, appid ASC, game ASC NULLS FIRST LIMIT 30
"""
TOP_GAMES_BY_REVIEWS_SQL = f"""
SELECT * FROM ({_PLAYTIME_BY_GAME}) s WHERE review_count >= 1000
ORDER BY review_count DESC, appid ASC, game ASC NULLS FIRST LIMIT 30
"""

# Both boards with their ranks.
_PLAYTIME_REPORT = f"""
WITH s AS ({_PLAYTIME_BY_GAME}),
q AS (SELECT * FROM s WHERE review_count >= 1000),
p AS (SELECT 'playtime' AS board, CAST(row_number() OVER (ORDER BY avg_playtime_hours DESC, appid ASC, game ASC NULLS FIRST) AS INTEGER) AS rank,
             appid, game, avg_playtime_hours, review_count FROM q),
r AS (SELECT 'reviews' AS board, CAST(row_number() OVER (ORDER BY review_count DESC, appid ASC, game ASC NULLS FIRST) AS INTEGER) AS rank,
             appid, game, avg_playtime_hours, review_count FROM q)
SELECT * FROM p WHERE rank <= 30 UNION ALL SELECT * FROM r WHERE rank <= 30
"""
PLAYTIME_REPORT_SQL = _PLAYTIME_REPORT

# (appid, game) pairs where the id has several titles or the title several ids.
GAME_TITLE_CONFLICTS_SQL = """
WITH p AS (
  SELECT appid, game, count(*) AS review_count, min(timestamp_created) AS first_created,
         max(timestamp_created) AS last_created
  FROM reviews WHERE appid IS NOT NULL AND game IS NOT NULL GROUP BY appid, game),
w AS (SELECT *, count(*) OVER (PARTITION BY appid) AS n_titles, count(*) OVER (PARTITION BY game) AS n_ids FROM p)
SELECT appid, game, review_count, first_created, last_created FROM w WHERE n_titles >= 2 OR n_ids >= 2
"""

# Positive share per game over clean rows flagged 0 or 1.
SENTIMENT_SHARE_BY_GAME_SQL = f"""
SELECT appid, count(*) AS review_count, count(*) FILTER (WHERE voted_up = 1) AS positive_reviews,
       count(*) FILTER (WHERE voted_up = 1) / count(*) AS positive_share
FROM reviews WHERE {_CLEAN} AND voted_up IN (0, 1) GROUP BY appid
"""

def _tie_keys():
    return [F.col("appid").asc_nulls_first(), F.col("game").asc_nulls_first()]


def count_by_game(reviews: DataFrame) -> DataFrame:
    """Rows per exact title on uncleaned data; two ids sharing a title give one row."""
    return reviews.groupBy("game").agg(F.count(F.lit(1)).alias("count"))


def top_games_by_rows(reviews: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent titles, ties by title ascending with NULL first."""
    return count_by_game(reviews).orderBy(F.desc("count"), F.col("game").asc_nulls_first()).limit(k)


def playtime_by_game(reviews: DataFrame, clean: bool = True) -> DataFrame:
    """Mean playtime at review (hours) and count of non-NULL review ids per (appid, game).

    Applies the shared validity rule first unless ``clean`` is False (the input is
    then taken as already clean).
    """
    src = clean_reviews(reviews) if clean else reviews
    return src.groupBy("appid", "game").agg(
        minutes_to_hours(F.avg("author_playtime_at_review")).alias("avg_playtime_hours"),
        F.count("recommendationid").alias("review_count"),
    )


def playtime_minutes_hours(reviews: DataFrame) -> DataFrame:
    """Mean playtime at review per (appid, game) in minutes and in hours."""
    return (
        clean_reviews(reviews)
        .groupBy("appid", "game")
        .agg(F.avg("author_playtime_at_review").alias("avg_playtime_minutes"))
        .withColumn("avg_playtime_hours", minutes_to_hours("avg_playtime_minutes"))
    )


def _top(summary: DataFrame, by: str, k: int, min_reviews: int) -> DataFrame:
    return filter_min_reviews(summary, min_reviews).orderBy(F.desc(by), *_tie_keys()).limit(k)


def top_games_by_playtime(reviews: DataFrame, k: int = 30, min_reviews: int = 1000) -> DataFrame:
    """Highest mean playtime at review among games with at least ``min_reviews`` reviews."""
    return _top(playtime_by_game(reviews), "avg_playtime_hours", k, min_reviews)


def top_games_by_reviews(reviews: DataFrame, k: int = 30, min_reviews: int = 1000) -> DataFrame:
    """Most reviewed games (clean rows) among games with at least ``min_reviews`` reviews."""
    return _top(playtime_by_game(reviews), "review_count", k, min_reviews)


def leaderboards(summary: DataFrame, k: int = 30, min_reviews: int = 1000) -> DataFrame:
    """Both boards from a per-game summary: (board, rank, appid, game, avg_playtime_hours, review_count).

    Each board is a top-k (``TakeOrderedAndProject``), so only ``k`` rows per board
    ever reach a single task; the rank is numbered over those rows only.
    """
    boards = []
    for board, by in (("playtime", "avg_playtime_hours"), ("reviews", "review_count")):
        order = [F.desc(by), *_tie_keys()]
        top = _top(summary, by, k, min_reviews)
        boards.append(
            top.select(
                F.lit(board).alias("board"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                "appid",
                "game",
                "avg_playtime_hours",
                "review_count",
            )
        )
    return boards[0].unionByName(boards[1])


def game_title_conflicts(reviews: DataFrame) -> DataFrame:
    """(appid, game) pairs where the id has several titles or the title several ids.

    Works on the pair table (one row per distinct pair), which is far smaller than
    the reviews, so the two counting windows shuffle little.
    """
    pairs = (
        reviews.filter(F.col("appid").isNotNull() & F.col("game").isNotNull())
        .groupBy("appid", "game")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.min("timestamp_created").alias("first_created"),
            F.max("timestamp_created").alias("last_created"),
        )
    )
    n_titles = F.count(F.lit(1)).over(Window.partitionBy("appid"))
    n_ids = F.count(F.lit(1)).over(Window.partitionBy("game"))
    return (
        pairs.withColumn("_t", n_titles)
        .withColumn("_i", n_ids)
        .filter((F.col("_t") >= 2) | (F.col("_i") >= 2))
        .drop("_t", "_i")
    )


def sentiment_share_by_game(reviews: DataFrame) -> DataFrame:
    """Share of positive reviews per game over clean rows flagged 0 or 1."""
    return (
        reviews.filter(is_clean() & F.col("voted_up").isin(0, 1))
        .groupBy("appid")
        .agg(F.count(F.lit(1)).alias("review_count"), F.count_if(F.col("voted_up") == 1).alias("positive_reviews"))
        .withColumn("positive_share", F.col("positive_reviews") / F.col("review_count"))
    )


# Rows and flag counts per appid (NULL a group), nothing cleaned.
STREAM_COUNTS_BY_GAME_SQL = """
SELECT appid, count(*) AS review_count, count(*) FILTER (WHERE voted_up = 1) AS positive_reviews,
       count(*) FILTER (WHERE voted_up = 0) AS negative_reviews
FROM reviews GROUP BY appid
"""

# Rows and positive rows per (UTC creation day, appid), known appids only.
DAILY_REVIEWS_SQL = """
SELECT CAST(to_timestamp(timestamp_created) AT TIME ZONE 'UTC' AS DATE) AS day, appid,
       count(*) AS review_count, count(*) FILTER (WHERE voted_up = 1) AS positive_reviews
FROM reviews WHERE appid IS NOT NULL GROUP BY 1, 2
"""


# The combined report: both length histograms and both leaderboards under one label column.
_COMBINED_REPORT = f"""
WITH h AS (
  SELECT CASE voted_up WHEN 1 THEN 'positive' ELSE 'negative' END AS report,
         CAST(length(review) AS INTEGER) AS review_length, count(*) AS review_count
  FROM reviews WHERE voted_up IN (0, 1) GROUP BY 1, 2),
b AS ({_PLAYTIME_REPORT})
SELECT report, review_length, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS INTEGER) AS appid,
       CAST(NULL AS VARCHAR) AS game, CAST(NULL AS DOUBLE) AS avg_playtime_hours, review_count FROM h
UNION ALL
SELECT board, NULL, rank, appid, game, avg_playtime_hours, review_count FROM b
"""
COMBINED_REPORT_SQL = _COMBINED_REPORT
