"""Laws that hold between jobs, and independence from the input's partitioning."""

import math
import os

import pytest
from pyspark.sql import functions as F

from reviewscope.operators import cohorts, lengths
from reviewscope.plans import study
from reviewscope.queries import STUDY_GAMES


@pytest.fixture(scope="module")
def reviews(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "reviews.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_histogram_totals_equal_flag_counts(reviews):
    counts = {r.sentiment: r.n for r in lengths.length_report_counts(reviews).groupBy("sentiment").agg(F.sum("review_count").alias("n")).collect()}
    assert counts["positive"] == reviews.filter("voted_up = 1").count()
    assert counts["negative"] == reviews.filter("voted_up = 0").count()


def test_study_moments_match_describe(reviews):
    no_minus_one = reviews.filter("voted_up IS NULL OR voted_up <> -1")
    hist, stats = study.game_length_study(no_minus_one, STUDY_GAMES)
    described = {r.appid: r for r in cohorts.describe_length(cohorts.study_cohort(no_minus_one, STUDY_GAMES)).collect()}
    for r in stats.collect():
        d = described[r.appid]
        assert (r.review_count, r.min_length, r.max_length) == (d.review_count, d.min_length, d.max_length)
        assert math.isclose(r.mean_length, d.mean_length, rel_tol=1e-12)
        assert math.isclose(r.stddev_length, d.stddev_length, rel_tol=1e-9)
    w = hist.groupBy("appid").agg(F.sum(F.col("negative_reviews") + F.col("positive_reviews")).alias("n")).collect()
    assert {r.appid: r.n for r in w} == {a: d.review_count for a, d in described.items()}


def test_rejected_and_clean_partition_the_rows(reviews):
    from reviewscope.operators import cleaning

    assert cleaning.clean_reviews(reviews).count() + cleaning.rejected_reviews(reviews).count() == reviews.count()
