"""The playtime report, the length report and the combined (benchmarked) report.

Each job scans its input once: the aggregation is computed a single time and
checkpointed to the shared folder (it is small - one row per game or per length),
then every output is derived from it. Without that, each ``show``/``write`` action
would rescan the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.columns import is_clean, minutes_to_hours, sentiment_label, text_length
from reviewscope.operators.games import leaderboards, playtime_by_game
from reviewscope.operators.lengths import length_report_counts
from reviewscope.session import materialize
from reviewscope.sources.csv import sink_csv_overwrite


def playtime_report(reviews: DataFrame, k: int = 30, min_reviews: int = 1000) -> DataFrame:
    """Both leaderboards (board, rank, appid, game, avg_playtime_hours, review_count).

    The per-game summary is computed once and checkpointed; the two top-k boards read it.
    """
    summary = materialize(playtime_by_game(reviews))
    return leaderboards(summary, k, min_reviews)


def write_length_histograms(counts: DataFrame, out_dir: str) -> tuple[str, str]:
    """Save the positive and negative histograms as headerless CSV folders of
    (review_length, count), each sorted by length ascending with NULL first.

    A histogram has one row per distinct review length, a number bounded by the
    longest review rather than by the row count, so each is sorted and written by a
    single task (one job, no sampling pass for a range partitioning).
    """
    paths = []
    for sentiment in ("positive", "negative"):
        path = f"{out_dir.rstrip('/')}/{sentiment}_reviews.csv"
        hist = (
            counts.filter(F.col("sentiment") == F.lit(sentiment))
            .select("review_length", F.col("review_count").alias("count"))
            .coalesce(1)
            .sortWithinPartitions(F.col("review_length").asc_nulls_first())
        )
        sink_csv_overwrite(hist, path)
        paths.append(path)
    return paths[0], paths[1]


def length_report(reviews: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Positive and negative review counts per exact length, (sentiment, review_length, review_count).

    One aggregation for both sentiments; when ``out_dir`` is given, both histograms are
    written from the kept aggregate without rescanning the source.
    """
    counts = length_report_counts(reviews)
    if out_dir is not None:
        counts = materialize(counts)
        write_length_histograms(counts, out_dir)
    return counts


def combined_aggregate(reviews: DataFrame) -> DataFrame:
    """Histogram counts and per-game playtime sums in ONE aggregation over one scan.

    A GROUPING SETS aggregation: set (sentiment, review_length) counts rows flagged
    0/1; set (appid, game) averages playtime over clean rows. Each input row feeds
    both sets through one Expand and one map-side partial aggregation, so the
    source is read once and the text column is dropped right after its length.
    """
    clean = is_clean()
    src = reviews.select(
        sentiment_label().alias("sentiment"),
        text_length("review").alias("review_length"),
        "appid",
        "game",
        F.when(clean, F.col("author_playtime_at_review")).alias("_pt"),
        (clean & F.col("recommendationid").isNotNull()).alias("_counted"),
        clean.alias("_clean"),
    )
    return src.groupingSets(
        [["sentiment", "review_length"], ["appid", "game"]],
        "sentiment",
        "review_length",
        "appid",
        "game",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg("_pt").alias("_avg_pt"),
        F.count_if(F.col("_counted")).alias("_rid_count"),
        F.count_if(F.col("_clean")).alias("_clean_rows"),
    )


def combined_report(
    reviews: DataFrame, out_dir: str | None = None, k: int = 30, min_reviews: int = 1000
) -> DataFrame:
    """Both length histograms and both playtime leaderboards from one scan.

    Returns the union under ``report`` ('positive', 'negative', 'playtime', 'reviews')
    with columns (report, review_length, rank, appid, game, avg_playtime_hours,
    review_count); writes the two histogram folders when ``out_dir`` is given.
    """
    agg = materialize(combined_aggregate(reviews))
    # grouping_id: bit set for each key column NOT in the set, in argument order
    # (sentiment, review_length, appid, game): the length set is 0b0011, the game set 0b1100.
    hist = agg.filter((F.col("_gid") == 3) & F.col("sentiment").isNotNull()).select(
        "sentiment", "review_length", F.col("_rows").alias("review_count")
    )
    summary = agg.filter((F.col("_gid") == 12) & (F.col("_clean_rows") > 0)).select(
        "appid",
        "game",
        minutes_to_hours("_avg_pt").alias("avg_playtime_hours"),
        F.col("_rid_count").alias("review_count"),
    )
    if out_dir is not None:
        write_length_histograms(hist, out_dir)
    boards = leaderboards(summary, k, min_reviews)
    hist_rows = hist.select(
        F.col("sentiment").alias("report"),
        "review_length",
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("int").alias("appid"),
        F.lit(None).cast("string").alias("game"),
        F.lit(None).cast("double").alias("avg_playtime_hours"),
        "review_count",
    )
    board_rows = boards.select(
        F.col("board").alias("report"),
        F.lit(None).cast("int").alias("review_length"),
        "rank",
        "appid",
        "game",
        "avg_playtime_hours",
        "review_count",
    )
    return hist_rows.unionByName(board_rows)
