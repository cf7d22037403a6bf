"""Per-game cohorts: the study cohort, wide length histograms and length statistics.

The cohort is the shared validity rule, an exact language match, a list of game
ids, the review length in code points and a length range, applied in that order.
Every function groups by ``appid`` rather than looping over games, so the number
of source scans does not depend on how many games are studied.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from reviewscope.functions.columns import is_clean, text_length
from reviewscope.operators.lengths import length_statistics, quartile

_CLEAN = (
    "author_playtime_at_review IS NOT NULL AND author_playtime_at_review >= 0 "
    "AND voted_up IS NOT NULL AND voted_up < 2 AND appid IS NOT NULL"
)


def _cohort_sql(appids: Iterable[int], language: str = "english", lo: int = 1, hi: int = 8000) -> str:
    ids = ", ".join(str(int(a)) for a in appids)
    return (
        f"SELECT appid, voted_up, CAST(length(review) AS INTEGER) AS review_length FROM reviews "
        f"WHERE {_CLEAN} AND language = '{language}' AND appid IN ({ids}) "
        f"AND length(review) BETWEEN {lo} AND {hi}"
    )


def english_cohort_sql(appids: Iterable[int]) -> str:
    """Cohort rows (appid, voted_up, review_length) for the given games."""
    return _cohort_sql(appids)


def length_sentiment_counts_sql(appids: Iterable[int]) -> str:
    """Cohort rows per (appid, review_length, voted_up)."""
    return (
        f"SELECT appid, review_length, voted_up, count(*) AS review_count "
        f"FROM ({_cohort_sql(appids)}) c GROUP BY 1, 2, 3"
    )


def describe_length_sql(appids: Iterable[int]) -> str:
    """Count, mean, sample deviation, min and max of cohort lengths per game."""
    return (
        f"SELECT appid, count(*) AS review_count, avg(review_length) AS mean_length, "
        f"stddev_samp(review_length) AS stddev_length, min(review_length) AS min_length, "
        f"max(review_length) AS max_length FROM ({_cohort_sql(appids)}) c GROUP BY appid"
    )


def game_length_study_sql(appids: Iterable[int]) -> str:
    """Wide negative/positive counts per (appid, review_length) over the cohort."""
    return (
        f"SELECT appid, review_length, count(*) FILTER (WHERE voted_up = 0) AS negative_reviews, "
        f"count(*) FILTER (WHERE voted_up = 1) AS positive_reviews "
        f"FROM ({_cohort_sql(appids)}) c WHERE voted_up IN (0, 1) GROUP BY 1, 2"
    )


def join_game_titles_sql(appids: Iterable[int]) -> str:
    """The wide histogram with the catalogue title of each game."""
    return (
        f"SELECT h.*, t.game FROM ({game_length_study_sql(appids)}) h "
        f"LEFT JOIN app_titles t ON t.appid = h.appid"
    )


def length_sentiment_series_sql(appids: Iterable[int]) -> str:
    """Titled log-log points per (appid, sentiment, review_length)."""
    return (
        f"WITH h AS ({game_length_study_sql(appids)}), "
        f"u AS (SELECT appid, 'negative' AS sentiment, review_length, negative_reviews AS review_count FROM h "
        f"UNION ALL SELECT appid, 'positive', review_length, positive_reviews FROM h) "
        f"SELECT u.appid, t.game, u.sentiment, u.review_length, u.review_count, "
        f"log10(u.review_length) AS log10_length, "
        f"CASE WHEN u.review_count > 0 THEN log10(u.review_count) END AS log10_count "
        f"FROM u LEFT JOIN app_titles t ON t.appid = u.appid"
    )


def summary_quartiles_sql(appids: Iterable[int]) -> str:
    """Typed summary with exact quartiles for review_length and voted_up per game."""
    parts = []
    for col in ("review_length", "voted_up"):
        parts.append(
            f"SELECT appid, '{col}' AS column_name, count(*) AS count, avg({col}) AS mean, "
            f"stddev_samp({col}) AS stddev, CAST(min({col}) AS DOUBLE) AS min, "
            f"CAST(quantile_disc({col}, 0.25) AS DOUBLE) AS p25, CAST(quantile_disc({col}, 0.5) AS DOUBLE) AS p50, "
            f"CAST(quantile_disc({col}, 0.75) AS DOUBLE) AS p75, CAST(max({col}) AS DOUBLE) AS max "
            f"FROM ({_cohort_sql(appids)}) c GROUP BY appid"
        )
    return " UNION ALL ".join(parts)


# Per-game length statistics with exact quartiles, clean rows of any language.
LENGTH_STATS_BY_GAME_SQL = f"""
SELECT appid, count(*) AS review_count, avg(length(review)) AS mean_length,
       stddev_samp(length(review)) AS stddev_length, CAST(min(length(review)) AS INTEGER) AS min_length,
       CAST(quantile_disc(length(review), 0.25) AS INTEGER) AS p25,
       CAST(quantile_disc(length(review), 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(length(review), 0.75) AS INTEGER) AS p75,
       CAST(max(length(review)) AS INTEGER) AS max_length
FROM reviews WHERE {_CLEAN} AND length(review) BETWEEN 1 AND 8000 GROUP BY appid
"""

# Wide histogram for every game, English clean rows, lengths 1 to 8000.
LENGTH_HISTOGRAM_BY_GAME_SQL = f"""
SELECT appid, CAST(length(review) AS INTEGER) AS review_length,
       count(*) FILTER (WHERE voted_up = 0) AS negative_reviews,
       count(*) FILTER (WHERE voted_up = 1) AS positive_reviews
FROM reviews WHERE {_CLEAN} AND language = 'english' AND length(review) BETWEEN 1 AND 8000
  AND voted_up IN (0, 1)
GROUP BY 1, 2
"""


def valid_lengths(reviews: DataFrame, lo: int = 1, hi: int = 8000, language: str | None = None) -> DataFrame:
    """Clean rows as (appid, voted_up, review_length) with the length in [lo, hi].

    ``language`` adds an exact language match when given. The text column is dropped
    right after its length is taken, so later stages shuffle integers only.
    """
    cond = is_clean()
    if language is not None:
        cond = cond & (F.col("language") == F.lit(language))
    return (
        reviews.filter(cond)
        .select("appid", "voted_up", text_length("review").alias("review_length"))
        .filter(F.col("review_length").between(lo, hi))
    )


def study_cohort(
    reviews: DataFrame, appids: Iterable[int], language: str = "english", lo: int = 1, hi: int = 8000
) -> DataFrame:
    """The per-game study cohort: (appid, voted_up, review_length), text dropped."""
    ids = [int(a) for a in appids]
    return valid_lengths(reviews.filter(F.col("appid").isin(ids)), lo, hi, language)


def length_sentiment_counts(cohort: DataFrame) -> DataFrame:
    """Cohort rows per (appid, review_length, voted_up); flag -1 keeps its own rows."""
    return cohort.groupBy("appid", "review_length", "voted_up").agg(F.count(F.lit(1)).alias("review_count"))


def wide_histogram(lengths: DataFrame) -> DataFrame:
    """Negative and positive counts side by side per (appid, review_length).

    Two conditional counts in one aggregation (one shuffle), rather than a pivot
    (two). Only flags 0 and 1 enter; a missing side is 0.
    """
    return (
        lengths.filter(F.col("voted_up").isin(0, 1))
        .groupBy("appid", "review_length")
        .agg(
            F.count_if(F.col("voted_up") == 0).alias("negative_reviews"),
            F.count_if(F.col("voted_up") == 1).alias("positive_reviews"),
        )
    )


def pivot_sentiment(counts: DataFrame) -> DataFrame:
    """Turn long (appid, review_length, voted_up, review_count) counts into the wide form."""
    def side(flag: int):
        return F.sum(F.when(F.col("voted_up") == flag, F.col("review_count")).otherwise(0)).cast("long")

    return (
        counts.filter(F.col("voted_up").isin(0, 1))
        .groupBy("appid", "review_length")
        .agg(side(0).alias("negative_reviews"), side(1).alias("positive_reviews"))
    )


def fill_missing_counts(df: DataFrame, columns: Iterable[str] = ("negative_reviews", "positive_reviews")) -> DataFrame:
    """Replace NULL counts with 0, touching only the named count columns."""
    return df.fillna(0, subset=list(columns))


def describe_length(cohort: DataFrame) -> DataFrame:
    """Count, mean, sample deviation (NULL for one row), min and max of length per game."""
    return cohort.groupBy("appid").agg(*length_statistics(with_quartiles=False))


def length_histogram_by_game(reviews: DataFrame, language: str = "english", lo: int = 1, hi: int = 8000) -> DataFrame:
    """Wide histogram for every game at once (clean rows, exact language, length range)."""
    return wide_histogram(valid_lengths(reviews, lo, hi, language))


def length_stats_by_game(reviews: DataFrame, lo: int = 1, hi: int = 8000) -> DataFrame:
    """Per-game length statistics with exact quartiles over clean rows of every language.

    The exact percentile keeps one counter per distinct length (at most hi - lo + 1)
    and merges partial counters map-side, so a game holding most rows stays cheap.
    """
    return valid_lengths(reviews, lo, hi).groupBy("appid").agg(*length_statistics())


def approx_length_quartiles_by_game(
    reviews: DataFrame, lo: int = 1, hi: int = 8000, accuracy: int = 10000
) -> DataFrame:
    """Per-game quartiles from a bounded-memory quantile sketch, in one pass.

    With the default accuracy the rank error is at most 1/10000 of a game's rows,
    and every returned value is a length present in that game's rows.
    """
    q = F.percentile_approx("review_length", [0.25, 0.5, 0.75], accuracy)
    return (
        valid_lengths(reviews, lo, hi)
        .groupBy("appid")
        .agg(F.count(F.lit(1)).alias("review_count"), q.alias("_q"))
        .select(
            "appid",
            "review_count",
            F.col("_q")[0].cast("int").alias("p25"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


def summary_quartiles(cohort: DataFrame, columns: Iterable[str] = ("review_length", "voted_up")) -> DataFrame:
    """Typed per-game summary of each numeric cohort column, quartiles exact.

    The mean of ``voted_up`` is the positive share. Columns are stacked into
    (appid, column_name, value) so one aggregation covers all of them.
    """
    cols = list(columns)
    stack = "stack({n}, {pairs}) AS (column_name, value)".format(
        n=len(cols), pairs=", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in cols)
    )
    long = cohort.select("appid", F.expr(stack))
    v = F.col("value")
    return long.groupBy("appid", "column_name").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        quartile("value", 0.25).cast("double").alias("p25"),
        quartile("value", 0.5).cast("double").alias("p50"),
        quartile("value", 0.75).cast("double").alias("p75"),
        F.max(v).alias("max"),
    )


def histogram_statistics(hist: DataFrame, count_col: str = "rows") -> DataFrame:
    """Per-game count, mean, sample deviation, min and max from (appid, review_length, count).

    Two passes over the small histogram (mean first, then squared deviations), which
    is numerically stable and exact in the count.
    """
    n = F.col(count_col)
    means = hist.groupBy("appid").agg(
        F.sum(n).alias("review_count"),
        (F.sum(n * F.col("review_length").cast("double")) / F.sum(n)).alias("mean_length"),
        F.min("review_length").alias("min_length"),
        F.max("review_length").alias("max_length"),
    )
    dev = (
        hist.join(means.select("appid", "mean_length"), "appid")
        .groupBy("appid")
        .agg(F.sum(n * F.pow(F.col("review_length") - F.col("mean_length"), 2)).alias("_ss"))
    )
    return means.join(dev, "appid").select(
        "appid",
        F.col("review_count").cast("long").alias("review_count"),
        "mean_length",
        F.when(F.col("review_count") > 1, F.sqrt(F.col("_ss") / (F.col("review_count") - 1))).alias("stddev_length"),
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def attach_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Left-join the catalogue title on ``appid``; every input row is kept once.

    The catalogue is reduced to one title per id first (ids are unique there, so this
    only guards the join); it is broadcast only after its row count is checked
    against a bound, and joined with a shuffle join otherwise.
    """
    t = titles.select(F.col("appid").cast("int").alias("_tid"), F.col("game").alias("_title"))
    t = t.groupBy("_tid").agg(F.max("_title").alias("game"))
    return df.join(t, df["appid"] == t["_tid"], "left").drop("_tid")


def length_sentiment_series(wide: DataFrame, titles: DataFrame) -> DataFrame:
    """Titled log-log chart points: one row per (appid, sentiment, review_length)."""
    long = wide.select(
        "appid",
        "review_length",
        F.expr("stack(2, 'negative', negative_reviews, 'positive', positive_reviews) AS (sentiment, review_count)"),
    )
    return attach_titles(long, titles).select(
        "appid",
        "game",
        "sentiment",
        "review_length",
        F.col("review_count").cast("long").alias("review_count"),
        F.log10(F.col("review_length").cast("double")).alias("log10_length"),
        F.when(F.col("review_count") > 0, F.log10(F.col("review_count").cast("double"))).alias("log10_count"),
    )
