"""The per-game length study: statistics and wide histograms for chosen games."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.cohorts import histogram_statistics, study_cohort
from reviewscope.session import materialize
from reviewscope.sources.csv import sink_csv_per_game


def cohort_length_counts(cohort: DataFrame) -> DataFrame:
    """(appid, review_length, negative_reviews, positive_reviews, rows) in one aggregation.

    ``rows`` counts every cohort row, flag -1 included, for the statistics; the two
    sentiment counts feed the wide histogram.
    """
    return cohort.groupBy("appid", "review_length").agg(
        F.count_if(F.col("voted_up") == 0).alias("negative_reviews"),
        F.count_if(F.col("voted_up") == 1).alias("positive_reviews"),
        F.count(F.lit(1)).alias("rows"),
    )


def game_length_study(
    reviews: DataFrame,
    appids: Iterable[int],
    out_dir: str | None = None,
    language: str = "english",
    lo: int = 1,
    hi: int = 8000,
) -> tuple[DataFrame, DataFrame]:
    """Per-game length statistics and wide histograms, from one scan for any number of games.

    Returns (histogram, statistics). With ``out_dir``, writes one headed CSV per game
    (``<out>/histograms/appid=<id>/``), ordered by length, and the statistics as a
    headed CSV folder (``<out>/statistics``), replacing earlier output.
    """
    counts = materialize(cohort_length_counts(study_cohort(reviews, appids, language, lo, hi)))
    hist = counts.filter((F.col("negative_reviews") + F.col("positive_reviews")) > 0).select(
        "appid", "review_length", "negative_reviews", "positive_reviews"
    )
    stats = histogram_statistics(counts, "rows")
    if out_dir is not None:
        base = out_dir.rstrip("/")
        sink_csv_per_game(hist, f"{base}/histograms")
        stats.coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{base}/statistics")
    return hist, stats
