"""From raw export records to a titled report per game, each review counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.columns import is_clean
from reviewscope.operators.cohorts import attach_titles
from reviewscope.operators.versions import latest_versions
from reviewscope.plans.ingest import ingest_records, read_ingested


def game_report(reviews: DataFrame, titles: DataFrame) -> DataFrame:
    """Reviews, authors, positive share and mean playtime of every game over clean ``reviews``.

    Of several rows of a review, the one updated last counts, then the one with the greatest ``line_id``.
    """
    columns = ["recommendationid", "appid", "author_steamid", "author_playtime_at_review", "voted_up"]
    order = F.struct("timestamp_updated", "line_id").alias("version")  # a null time is the lowest
    latest = latest_versions(reviews.where("recommendationid is not null").select(*columns, order), version="version")
    up, down = F.count_if(F.col("voted_up") == 1), F.count_if(F.col("voted_up") == 0)
    games = latest.where(is_clean()).groupBy("appid").agg(
        F.count("*").alias("review_count"), F.count_distinct("author_steamid").alias("unique_authors"),
        F.try_divide(up, up + down).alias("positive_share"), (F.avg("author_playtime_at_review") / 60).alias("avg_playtime_hours"),
    )
    return attach_titles(games, titles).select("appid", "game", "review_count", "unique_authors", "positive_share", "avg_playtime_hours")


def export_game_report(records: DataFrame, titles: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the records, set bad ones aside, and write the report; earlier output is replaced.

    ``out_dir`` holds ``records`` (as the ingest writes them) and ``report``.
    """
    spark = records.sparkSession
    ingest_records(records, f"{out_dir}/records", "line_id")
    game_report(read_ingested(spark, f"{out_dir}/records", "line_id"), titles).write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")
