"""Ready-made runs of every job over a data folder, each ``(spark, tables_dir) -> DataFrame``.

These bind the jobs to the tables of one folder (``reviews``, ``export_lines``,
``app_titles`` as Parquet) with the standard parameters. Runs that must write
(reports, ingest, round trips, merges) put their output in a fresh folder under
the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope import tables
from reviewscope.operators import (
    affinity, cleaning, cohorts, games, history, lengths, model, prediction, rows, texts, timelines, trends, versions,
)
from reviewscope.plans import author_sketches, game_report, ingest, reports, search, study, upsert
from reviewscope.session import materialize, work_path
from reviewscope.sources import csv as csvio
from reviewscope.sources import exports


# The games of the per-game study: the four most-reviewed games of the review tables.
STUDY_GAMES = (200060, 1834440, 3183840, 3134730)
STUDY_LANGUAGE = "english"


def _reviews(spark, tables_dir):
    return tables.reviews(spark, tables_dir)


def _cohort(spark, tables_dir):
    return cohorts.study_cohort(_reviews(spark, tables_dir), STUDY_GAMES, STUDY_LANGUAGE)


# -- cleaning --


def run_clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_reviews(_reviews(spark, tables_dir))


def run_rejected_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the quarantine (all columns plus reason), returns (recommendationid, timestamp_updated, reason)."""
    out = work_path(spark, "rejected_reviews", unique=True)
    cleaning.rejected_reviews(_reviews(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("recommendationid", "timestamp_updated", "reason")


# -- games --


def run_count_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.count_by_game(_reviews(spark, tables_dir))


def run_top_games_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.top_games_by_rows(_reviews(spark, tables_dir), k=15)


def run_playtime_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.playtime_by_game(_reviews(spark, tables_dir))


def run_playtime_minutes_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.playtime_minutes_hours(_reviews(spark, tables_dir))


def run_top_games_by_playtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.top_games_by_playtime(_reviews(spark, tables_dir), k=30, min_reviews=1000)


def run_top_games_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.top_games_by_reviews(_reviews(spark, tables_dir), k=30, min_reviews=1000)


def run_playtime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.playtime_report(_reviews(spark, tables_dir), k=30, min_reviews=1000)


def run_game_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.game_title_conflicts(_reviews(spark, tables_dir))


def run_sentiment_share_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.sentiment_share_by_game(_reviews(spark, tables_dir))


# -- profile --


def run_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 5 reviews by (recommendationid, timestamp_updated); a top-k, not a scan cap."""
    return rows.limit_rows(_reviews(spark, tables_dir), 5, ["recommendationid", "timestamp_updated"])


# -- lengths --


def run_review_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lengths.review_lengths(_reviews(spark, tables_dir))


def run_length_histogram_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lengths.length_histogram_positive(_reviews(spark, tables_dir))


def run_length_histogram_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lengths.length_histogram_negative(_reviews(spark, tables_dir))


def run_top_review_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lengths.top_review_lengths(_reviews(spark, tables_dir), voted_up=1, k=25)


def _both_histograms(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The positive and the negative histogram, from one pass over the reviews."""
    return lengths.split_histograms(materialize(lengths.length_report_counts(_reviews(spark, tables_dir))))


def run_join_length_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lengths.join_length_histograms(*_both_histograms(spark, tables_dir))


def run_union_length_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lengths.union_length_histograms(*_both_histograms(spark, tables_dir))


def run_length_stats_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lengths.length_stats_by_sentiment(_reviews(spark, tables_dir))


def run_length_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "length_report", unique=True)
    return reports.length_report(_reviews(spark, tables_dir), out)


def run_combined_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "combined_report", unique=True)
    return reports.combined_report(_reviews(spark, tables_dir), out, k=30, min_reviews=1000)


def run_length_sentiment_logit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.length_sentiment_logit(_reviews(spark, tables_dir))


# -- cohorts --


def run_english_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cohort(spark, tables_dir)


def run_length_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.length_sentiment_counts(_cohort(spark, tables_dir))


def run_describe_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.describe_length(_cohort(spark, tables_dir))


def run_summary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.summary_quartiles(_cohort(spark, tables_dir))


def run_length_stats_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.length_stats_by_game(_reviews(spark, tables_dir))


def run_length_histogram_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.length_histogram_by_game(_reviews(spark, tables_dir), STUDY_LANGUAGE)


def run_approx_length_quartiles_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.approx_length_quartiles_by_game(_reviews(spark, tables_dir))


def run_game_length_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "game_length_study", unique=True)
    hist, _ = study.game_length_study(_reviews(spark, tables_dir), STUDY_GAMES, out, STUDY_LANGUAGE)
    return hist


def run_join_game_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist, _ = study.game_length_study(_reviews(spark, tables_dir), STUDY_GAMES, None, STUDY_LANGUAGE)
    return cohorts.attach_titles(hist, tables.app_titles(spark, tables_dir))


def run_length_sentiment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist, _ = study.game_length_study(_reviews(spark, tables_dir), STUDY_GAMES, None, STUDY_LANGUAGE)
    return cohorts.length_sentiment_series(hist, tables.app_titles(spark, tables_dir))


def run_scan_game_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-game CSV files of the study, then load every file back."""
    out = work_path(spark, "game_histograms", unique=True)
    study.game_length_study(_reviews(spark, tables_dir), STUDY_GAMES, out, STUDY_LANGUAGE)
    return csvio.scan_game_histograms(spark, f"{out}/histograms")


# -- versions --


def run_latest_review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "latest_review_versions", unique=True)
    versions.latest_review_versions(_reviews(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_review_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the monthly batches in two sittings (a stop half-way, then a resume), compact, return the table."""
    target = work_path(spark, "review_upsert", unique=True)
    reviews = _reviews(spark, tables_dir)
    months = upsert.stage_delivery(reviews, target, "reviews")
    upsert.upsert_reviews(reviews, target, "reviews", max_batches=len(months) // 2)
    upsert.upsert_reviews(reviews, target, "reviews")
    upsert.compact(spark, target)
    return upsert.current_table(spark, target)


def run_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "csv_round_trip", unique=True)
    csvio.write_csv_lossless(_reviews(spark, tables_dir), out)
    return csvio.read_csv_lossless(spark, out)


# -- trends --


def run_weekly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekly_sentiment_trend(_reviews(spark, tables_dir))


def run_language_share_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.language_share_by_game(_reviews(spark, tables_dir))


def run_playtime_quartiles_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.playtime_quartiles_by_game(_reviews(spark, tables_dir))


def run_changed_verdicts_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.changed_verdicts_by_game(_reviews(spark, tables_dir))


def run_early_access_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.early_access_sentiment(_reviews(spark, tables_dir))


def run_helpfulness_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.helpfulness_by_length(_reviews(spark, tables_dir))


# -- games and authors --


def run_similar_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.similar_games(_reviews(spark, tables_dir))


def run_suggest_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.suggest_games(_reviews(spark, tables_dir))


def run_authors_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the daily sketches and answers from them."""
    folder = work_path(spark, "author_sketches", unique=True)
    author_sketches.add_reviews(_reviews(spark, tables_dir), folder)
    return author_sketches.monthly_authors(spark, folder)


def run_search_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the word index and answers three searches from it."""
    folder = work_path(spark, "word_index", unique=True)
    search.write_index(_reviews(spark, tables_dir), folder)
    return search.search(spark, folder, ["crash refund", "cozy story music", "Ping region"])


# -- timelines --


def run_score_before_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.score_before_review(_reviews(spark, tables_dir))


def run_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.review_bursts(_reviews(spark, tables_dir))


def run_score_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.score_change_points(_reviews(spark, tables_dir))


# -- predictions --


def run_predict_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns from the reviews before 2024 and scores the others."""
    path = work_path(spark, "recommendation_model", unique=True)
    return prediction.predict_recommendation(_reviews(spark, tables_dir), 1_704_067_200, path)


# -- exports --


def _records(spark, tables_dir):
    return tables.export_lines(spark, tables_dir)


def run_scan_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.scan_records_typed(_records(spark, tables_dir))


def run_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "export_ingest", unique=True)
    return ingest.export_ingest(_records(spark, tables_dir), out)


def run_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "export_ingest", unique=True)
    ingest.ingest_records(_records(spark, tables_dir), out)
    return ingest.read_quarantine(spark, out)


def run_export_game_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "export_game_report", unique=True)
    return game_report.export_game_report(_records(spark, tables_dir), tables.app_titles(spark, tables_dir), out)


def run_export_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.export_profile(_records(spark, tables_dir))


def run_audit_vote_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.audit_vote_values(_records(spark, tables_dir), k=25)


def run_repeated_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.repeated_export_records(_records(spark, tables_dir))


def run_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.export_file_inventory(_records(spark, tables_dir))


# -- texts and history --


def run_language_script_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return texts.language_script_mismatch(_reviews(spark, tables_dir), tables.run_reviews(spark, tables_dir))


def run_copied_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return texts.copied_review_texts(_reviews(spark, tables_dir), tables.run_reviews(spark, tables_dir))


def run_sentiment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return texts.sentiment_words(_reviews(spark, tables_dir))


def run_run_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the change log as a table and reads it back."""
    out = work_path(spark, "run_change_log", unique=True)
    history.run_change_log(tables.run_reviews(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def run_review_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.review_survival(tables.run_reviews(spark, tables_dir))


def run_game_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.game_score_history(_reviews(spark, tables_dir))


def run_review_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.review_quality_report(_reviews(spark, tables_dir), tables.app_titles(spark, tables_dir))
