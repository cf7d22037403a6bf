"""Small helpers over the Hadoop filesystem of the session (works for any URI scheme)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.schema import REVIEW_SCHEMA
from reviewscope.sources.csv import scan_csv_typed


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def mark(spark: SparkSession, path: str) -> None:
    """Make an empty file at ``path``, or leave the one that is there."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p.getParent())
    fs.createNewFile(p)


def load_reviews(spark: SparkSession, path: str, fmt: str | None = None, **csv_options) -> DataFrame:
    """Open a review table: Parquet when ``fmt`` is 'parquet' or the path ends in .parquet,
    otherwise headed CSV with the fixed schema."""
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "parquet":
        return spark.read.parquet(path)
    return scan_csv_typed(spark, path, REVIEW_SCHEMA, **csv_options)
