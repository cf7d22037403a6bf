"""Logistic model of recommendation against the logarithm of review length."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.columns import text_length
from reviewscope.session import materialize


def length_sentiment_data(reviews: DataFrame) -> DataFrame:
    """Sufficient statistics for the fit: one row per distinct length with its two counts.

    Rows with flag 0 or 1 and length at least 1 enter. The fit only ever touches
    this histogram, whose size is the number of distinct lengths, not of reviews.
    """
    return (
        reviews.filter(F.col("voted_up").isin(0, 1))
        .select(text_length("review").alias("review_length"), "voted_up")
        .filter(F.col("review_length") >= 1)
        .groupBy("review_length")
        .agg(
            F.count_if(F.col("voted_up") == 1).cast("double").alias("n1"),
            F.count_if(F.col("voted_up") == 0).cast("double").alias("n0"),
        )
        .select(F.log10(F.col("review_length").cast("double")).alias("x"), "n1", "n0")
    )


def _newton_terms(hist: DataFrame, a: float, b: float):
    eta = F.lit(a) + F.lit(b) * F.col("x")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    n = F.col("n1") + F.col("n0")
    r = F.col("n1") - n * p
    w = n * p * (F.lit(1.0) - p)
    row = hist.agg(
        F.sum(r).alias("ga"),
        F.sum(r * F.col("x")).alias("gb"),
        F.sum(w).alias("haa"),
        F.sum(w * F.col("x")).alias("hab"),
        F.sum(w * F.col("x") * F.col("x")).alias("hbb"),
    ).first()
    return row


def _log_loss(hist: DataFrame, a: float, b: float):
    eta = F.lit(a) + F.lit(b) * F.col("x")
    # log p = -log(1 + e^-eta), log(1 - p) = -log(1 + e^eta), both via a stable softplus
    def softplus(z):
        return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))

    nll = F.col("n1") * softplus(-eta) + F.col("n0") * softplus(eta)
    return hist.agg(F.sum(nll).alias("nll"), F.sum(F.col("n1") + F.col("n0")).alias("n")).first()


def fit_length_sentiment(reviews: DataFrame, max_iter: int = 100, tol: float = 1e-12):
    """Unpenalised maximum-likelihood fit of P(voted_up = 1) on log10(review_length).

    Newton-Raphson on the per-length histogram: each step is one small Spark
    aggregation that returns five sums. Returns (intercept, slope, n_rows, log_loss).
    """
    hist = materialize(length_sentiment_data(reviews))
    # Start from the intercept-only fit (log-odds of the positive share).
    tot = hist.agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0")).first()
    if not tot or not tot["n1"] or not tot["n0"]:
        a = b = 0.0
    else:
        a, b = math.log(tot["n1"] / tot["n0"]), 0.0
    for _ in range(max_iter):
        t = _newton_terms(hist, a, b)
        if t is None or t["haa"] is None:
            return None, None, 0, None
        det = t["haa"] * t["hbb"] - t["hab"] * t["hab"]
        if det <= 0 or not math.isfinite(det):
            break
        da = (t["hbb"] * t["ga"] - t["hab"] * t["gb"]) / det
        db = (t["haa"] * t["gb"] - t["hab"] * t["ga"]) / det
        a, b = a + da, b + db
        if max(abs(da), abs(db)) < tol * (1.0 + max(abs(a), abs(b))):
            break
    ll = _log_loss(hist, a, b)
    n = int(ll["n"] or 0)
    return a, b, n, (ll["nll"] / n if n else None)


def length_sentiment_logit(reviews: DataFrame) -> DataFrame:
    """One row: intercept, slope, n_rows and mean log loss of the fit."""
    a, b, n, loss = fit_length_sentiment(reviews)
    spark = reviews.sparkSession
    return spark.createDataFrame(
        [(a, b, n, loss)], "intercept double, slope double, n_rows bigint, log_loss double"
    )
