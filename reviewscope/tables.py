"""Opening the review tables of a data folder (``reviews``, ``run_reviews``, ``export_lines``, ``app_titles``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scraped review version, 24 columns."""
    return spark.read.parquet(table_path(tables_dir, "reviews"))


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export records: (line_id, file_name, line_no, line)."""
    return spark.read.parquet(table_path(tables_dir, "export_lines"))


def run_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review that a scrape run saw."""
    return spark.read.parquet(table_path(tables_dir, "run_reviews"))


def app_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game catalogue: (appid, game)."""
    return spark.read.parquet(table_path(tables_dir, "app_titles"))
