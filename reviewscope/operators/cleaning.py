"""The shared validity rule, the rows it sets aside, and the cohort filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.columns import is_clean, rejection_reason, text_length

# Rows that pass the validity rule, all columns unchanged.
CLEAN_REVIEWS_SQL = """
SELECT * FROM reviews
WHERE author_playtime_at_review IS NOT NULL AND author_playtime_at_review >= 0
  AND voted_up IS NOT NULL AND voted_up < 2 AND appid IS NOT NULL
"""

# Rows that fail the validity rule, with the first check each one breaks.
REJECTED_REVIEWS_SQL = """
SELECT recommendationid, timestamp_updated,
       CASE WHEN author_playtime_at_review IS NULL THEN 'null_playtime'
            WHEN author_playtime_at_review < 0 THEN 'negative_playtime'
            WHEN voted_up IS NULL OR voted_up >= 2 THEN 'bad_vote'
            ELSE 'null_appid' END AS reason
FROM reviews
WHERE NOT (author_playtime_at_review IS NOT NULL AND author_playtime_at_review >= 0
           AND voted_up IS NOT NULL AND voted_up < 2 AND appid IS NOT NULL)
"""


def filter_not_null(reviews: DataFrame, columns: Iterable[str] = ("author_playtime_at_review", "appid")) -> DataFrame:
    """Keep rows where every named column is known."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return reviews.filter(cond)


def filter_compare(reviews: DataFrame) -> DataFrame:
    """Keep ``voted_up < 2`` and playtime at review ``>= 0``; NULL fails both."""
    return reviews.filter((F.col("voted_up") < 2) & (F.col("author_playtime_at_review") >= 0))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Rows passing the shared validity rule, columns unchanged, repeats kept.

    One conjunctive filter, so Catalyst pushes every comparison into the scan.
    """
    return reviews.filter(is_clean())


def rejected_reviews(reviews: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows failing the validity rule plus ``reason``, the first check they break.

    ``columns`` selects which input columns to keep (all by default). Together with
    :func:`clean_reviews` the rows partition the input.
    """
    cols = list(columns) if columns is not None else reviews.columns
    return reviews.filter(~is_clean()).select(*cols, rejection_reason().alias("reason"))


def split_valid(reviews: DataFrame, out_clean: str, out_rejected: str) -> None:
    """Write the clean rows and the quarantined rows (with reason) as two Parquet tables."""
    clean_reviews(reviews).write.mode("overwrite").parquet(out_clean)
    rejected_reviews(reviews).write.mode("overwrite").parquet(out_rejected)


def filter_sentiment(reviews: DataFrame, voted_up: int = 1) -> DataFrame:
    """Rows whose flag equals ``voted_up`` (1 positive, 0 negative)."""
    return reviews.filter(F.col("voted_up") == F.lit(voted_up))


def filter_language(reviews: DataFrame, language: str = "english") -> DataFrame:
    """Exact, case- and space-sensitive language match."""
    return reviews.filter(F.col("language") == F.lit(language))


def filter_games(reviews: DataFrame, appids: Iterable[int]) -> DataFrame:
    """Keep the listed game ids (an IN list the scan can use for row-group skipping)."""
    return reviews.filter(F.col("appid").isin([int(a) for a in appids]))


def filter_length_range(df: DataFrame, lo: int = 1, hi: int = 8000, column: str = "review_length") -> DataFrame:
    """Keep lengths from ``lo`` to ``hi`` inclusive; NULL lengths drop out."""
    return df.filter(F.col(column).between(lo, hi))


def filter_min_reviews(summary: DataFrame, min_reviews: int = 1000, column: str = "review_count") -> DataFrame:
    """HAVING-style threshold on an aggregated count, bound included."""
    return summary.filter(F.col(column) >= F.lit(min_reviews))


def with_review_length(reviews: DataFrame, source: str = "review") -> DataFrame:
    """Add ``review_length`` in code points."""
    return reviews.withColumn("review_length", text_length(source))


def review_quality_report(reviews: DataFrame, titles: DataFrame) -> DataFrame:
    """How many review rows break each data-quality rule; a row may break several."""
    known = titles.select(F.col("appid").cast("int").alias("appid"), F.lit(True).alias("known")).distinct()
    c = F.col
    rules = {
        "missing_game": c("appid").isNull(),
        "unknown_game": c("appid").isNotNull() & c("known").isNull(),
        "bad_vote": c("voted_up").isNull() | ~c("voted_up").isin(0, 1),
        "bad_playtime": c("author_playtime_at_review").isNull() | (c("author_playtime_at_review") < 0),
        "playtime_over_total": c("author_playtime_at_review") > c("author_playtime_forever"),
        "updated_before_created": c("timestamp_updated") < c("timestamp_created"),
        "untidy_language": c("language").isNull() | (c("language") == "") | c("language").rlike("[ A-Z]"),
        "empty_review": c("review").isNull() | c("review").rlike(r"\A[ \t\n\r]*\z"),
    }
    broken = [F.count_if(rule).alias(name) for name, rule in rules.items()]
    # Summed per version first: what is beyond the first row of each is a repeat.
    versions = reviews.join(known, "appid", "left").groupBy("recommendationid", "timestamp_updated").agg(F.count("*").alias("n"), *broken)
    total = versions.agg(F.sum("n").alias("n"), *[F.sum(r).alias(r) for r in rules], F.sum(c("n") - 1).alias("repeated_row"))
    names = [*rules, "repeated_row"]
    listed = F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(r, F.lit(0)).alias("failing_rows")) for r in names])
    return total.select("n", F.explode(listed).alias("r")).select("r.rule", "r.failing_rows", (c("r.failing_rows") / c("n")).alias("failing_share"))


REVIEW_QUALITY_REPORT_SQL = r"""
WITH r AS (SELECT * FROM reviews), n AS (SELECT count(*) AS n FROM r), c AS (
  SELECT 'missing_game' AS rule, count(*) AS failing_rows FROM r WHERE appid IS NULL
  UNION ALL SELECT 'unknown_game', count(*) FROM r WHERE appid IS NOT NULL AND appid NOT IN (SELECT appid FROM app_titles WHERE appid IS NOT NULL)
  UNION ALL SELECT 'bad_vote', count(*) FROM r WHERE voted_up IS NULL OR voted_up NOT IN (0, 1)
  UNION ALL SELECT 'bad_playtime', count(*) FROM r WHERE author_playtime_at_review IS NULL OR author_playtime_at_review < 0
  UNION ALL SELECT 'playtime_over_total', count(*) FROM r WHERE author_playtime_at_review > author_playtime_forever
  UNION ALL SELECT 'updated_before_created', count(*) FROM r WHERE timestamp_updated < timestamp_created
  UNION ALL SELECT 'untidy_language', count(*) FROM r WHERE language IS NULL OR language = '' OR regexp_matches(language, '[ A-Z]')
  UNION ALL SELECT 'empty_review', count(*) FROM r WHERE review IS NULL OR regexp_full_match(review, '[ \t\n\r]*')
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT recommendationid, timestamp_updated FROM r)))
SELECT rule, failing_rows, failing_rows / nullif(n, 0) AS failing_share FROM c, n
"""
