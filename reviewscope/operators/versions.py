"""Review versions: keep the latest scrape of each review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.schema import REVIEW_COLUMNS

LATEST_REVIEW_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY recommendationid ORDER BY timestamp_updated DESC) AS rn
  FROM reviews) WHERE rn = 1
"""


def latest_versions(df: DataFrame, key: str = "recommendationid", version: str = "timestamp_updated") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, columns unchanged.

    An aggregation (max over a struct led by the version) rather than a window, so
    repeats collapse map-side before the shuffle and a key carried by very many
    rows is combined in parts instead of being sorted whole in one task. Rows that
    tie on (key, version) are identical, so the choice among them cannot matter.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col("_best")[c].alias(c) for c in [version, *others]]).select(*df.columns)


def latest_review_versions(reviews: DataFrame) -> DataFrame:
    """Latest version of every review, all 24 columns, nothing cleaned."""
    return latest_versions(reviews.select(*REVIEW_COLUMNS))
