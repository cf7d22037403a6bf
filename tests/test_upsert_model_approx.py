"""Upsert resume and re-apply, the logistic fit against a direct solve, sketch error bounds."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from reviewscope.operators import cohorts, model, versions
from reviewscope.plans import upsert
from tests.rows import reviews_df

MONTH = 31 * 86400


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _versions(ids, months, votes=lambda i: i % 2):
    return [
        {"recommendationid": i, "timestamp_updated": 1500000000 + m * MONTH + i, "voted_up": votes(i + m)} for m in months for i in ids
    ]


def test_upsert_resumes_and_reapplies(spark, scratch):
    rows = _versions(range(20), range(3))
    df = reviews_df(spark, [*rows, dict(rows[-1])], base=True)  # with an exact repeat
    target = f"{scratch}/table"
    first = upsert.upsert_reviews(df, target, "a", max_batches=1)
    assert len(first) == 1
    rest = upsert.upsert_reviews(df, target, "a")
    assert len(rest) == 2 and not set(first) & set(rest)
    before = _rows(upsert.current_table(spark, target))
    assert before == _rows(versions.latest_review_versions(df))
    for month in (first[0], rest[-1]):
        upsert.apply_batch(spark, target, "a", month)
        assert _rows(upsert.current_table(spark, target)) == before
    path = upsert.compact(spark, target)
    assert upsert.compact(spark, target) == path
    assert _rows(spark.read.parquet(path)) == before == _rows(upsert.current_table(spark, target))
    assert upsert.upsert_reviews(df, target, "a") == []


def test_upsert_takes_every_delivery(spark, scratch):
    target = f"{scratch}/table"
    deliveries = {
        "first": _versions(range(3), [5, 6]),
        "new reviews for an applied month": _versions(range(10, 13), [6]),
        "an older month": _versions(range(20, 23), [1]),
        "older and newer versions": _versions(range(2), [2, 9], votes=lambda i: 1),
    }
    every = []
    for number, (name, rows) in enumerate(deliveries.items()):
        every += rows
        assert upsert.upsert_reviews(reviews_df(spark, rows, base=True), target, name)
        want = _rows(versions.latest_review_versions(reviews_df(spark, every, base=True)))
        assert _rows(upsert.current_table(spark, target)) == want, name
        if number % 2 == 0:
            upsert.compact(spark, target)
            assert _rows(upsert.current_table(spark, target)) == want, name


def test_one_snapshot_or_batch_is_read_without_a_merge(spark, scratch):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    rows = _versions(range(9), [3]) + [{"recommendationid": 3, "timestamp_updated": 1500000000 + 3 * MONTH + 4, "review": None, "appid": None}]
    df, target = reviews_df(spark, [*rows, *rows], base=True), f"{scratch}/table"  # each row twice, one review in two versions
    later = reviews_df(spark, _versions(range(5, 12), [4]), base=True)
    assert len(upsert.upsert_reviews(df, target, "a")) == 1
    one_batch = upsert.current_table(spark, target)
    assert "Exchange" not in plan(one_batch) and _rows(one_batch) == _rows(versions.latest_review_versions(df))
    upsert.upsert_reviews(later, target, "b")
    merged, want = upsert.current_table(spark, target), _rows(versions.latest_review_versions(df.union(later)))
    assert "Exchange" in plan(merged) and _rows(merged) == want
    upsert.compact(spark, target)
    snapshot = upsert.current_table(spark, target)
    assert "Exchange" not in plan(snapshot) and _rows(snapshot) == want


def test_more_months_need_no_more_listings(spark, scratch, monkeypatch):
    listed, list_children = [], upsert.list_children
    monkeypatch.setattr(upsert, "list_children", lambda spark, path: listed.append(path) or list_children(spark, path))
    counts = []
    for months in (2, 6):
        listed.clear()
        assert len(upsert.upsert_reviews(reviews_df(spark, _versions(range(3), range(months)), base=True), f"{scratch}/{months}", "a")) == months
        counts.append(len(listed))
    assert counts[0] == counts[1]


def test_upsert_ignores_an_unfinished_split(spark, scratch):
    df = reviews_df(spark, _versions(range(7), range(4)), base=True)
    target = f"{scratch}/table"
    # A stop while the delivery was split left rows in a folder without its marker.
    df.selectExpr("*", "'2017-07' AS batch").write.partitionBy("batch").parquet(f"{target}/log/a.00000000")
    os.remove(f"{target}/log/a.00000000/_SUCCESS")
    assert upsert.current_table(spark, target).isEmpty()
    assert len(upsert.upsert_reviews(df, target, "a")) == 4
    assert _rows(upsert.current_table(spark, target)) == _rows(versions.latest_review_versions(df))


def _direct_fit(x, y):
    a = b = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a + b * x)))
        g = np.array([np.sum(y - p), np.sum((y - p) * x)])
        w = p * (1 - p)
        h = np.array([[np.sum(w), np.sum(w * x)], [np.sum(w * x), np.sum(w * x * x)]])
        step = np.linalg.solve(h, g)
        a, b = a + step[0], b + step[1]
        if np.max(np.abs(step)) < 1e-13:
            break
    p = 1 / (1 + np.exp(-(a + b * x)))
    return a, b, -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


def test_logit_matches_direct_solve(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "reviews.parquet")
    pdf = pd.read_parquet(path, columns=["review", "voted_up"])
    pdf = pdf[pdf.voted_up.isin([0, 1]) & pdf.review.notna()]
    lens = pdf.review.map(len)
    pdf = pdf[lens >= 1]
    x = np.log10(pdf.review.map(len).to_numpy(dtype=float))
    y = pdf.voted_up.to_numpy(dtype=float)
    a, b, loss = _direct_fit(x, y)
    (r,) = model.length_sentiment_logit(spark.read.parquet(path)).collect()
    assert r.n_rows == len(y)
    assert math.isclose(r.intercept, a, rel_tol=1e-7, abs_tol=1e-9)
    assert math.isclose(r.slope, b, rel_tol=1e-7, abs_tol=1e-9)
    assert math.isclose(r.log_loss, loss, rel_tol=1e-9)


def test_approx_quartiles_rank_bound(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "reviews.parquet"))
    vals = cohorts.valid_lengths(df).toPandas()
    got = cohorts.approx_length_quartiles_by_game(df).toPandas().set_index("appid")
    for appid, grp in vals.groupby("appid"):
        v = np.sort(grp.review_length.to_numpy())
        n = len(v)
        row = got.loc[appid]
        assert row.review_count == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            q = row[col]
            assert q in set(v)
            assert np.sum(v < q) / n <= p + 0.01 and np.sum(v <= q) / n >= p - 0.01


def test_playtime_quartiles_rank_bound(spark, data_root):
    from reviewscope.operators import cleaning, trends

    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "reviews.parquet"))
    vals = cleaning.clean_reviews(df).select("appid", "author_playtime_at_review").toPandas()
    got = trends.playtime_quartiles_by_game(df).toPandas().set_index("appid")
    for appid, grp in vals.groupby("appid"):
        v = np.sort(grp.author_playtime_at_review.to_numpy())
        n = len(v)
        for p, col in ((0.25, "p25_minutes"), (0.5, "p50_minutes"), (0.75, "p75_minutes")):
            q = got.loc[appid][col]
            assert np.sum(v < q) / n <= p + 0.01 and np.sum(v <= q) / n >= p - 0.01
