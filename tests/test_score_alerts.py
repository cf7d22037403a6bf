"""Alerts of a review stream: raised, changed and withdrawn by late and edited reviews, across restarts."""

import datetime
import os

import pytest

from reviewscope import tables
from reviewscope.streaming import alerts
from tests.helpers import assert_same_rows, duck
from tests.rows import reviews_df

MONDAY = 1499644800  # 2017-07-10
WEEK = 7 * 86400


def _votes(first_id, week, votes, updated=0, appid=10):
    """One review per vote, all written in the given week."""
    return [
        {"recommendationid": first_id + i, "appid": appid, "voted_up": v, "timestamp_created": MONDAY + week * WEEK + i, "timestamp_updated": MONDAY + updated}
        for i, v in enumerate(votes)
    ]


def _arrive(spark, scratch, name, rows):
    """Land one more file, run the stream over it, and return the standing alerts."""
    reviews_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
    alerts.start_score_alerts(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    return sorted(tuple(r) for r in alerts.read_score_alerts(spark, f"{scratch}/out").collect())


def test_alerts_follow_late_and_edited_reviews(spark, scratch, monkeypatch):
    monkeypatch.setattr(alerts, "MERGE_EVERY", 2)  # so that snapshots are read too
    week = lambda k: datetime.date(2017, 7, 10) + datetime.timedelta(weeks=k)
    good = _votes(1, 0, [1, 1, 1, 1, 1])
    assert _arrive(spark, scratch, "a", good) == []
    bad = _votes(11, 2, [0, 0, 0, 1, 1])
    assert _arrive(spark, scratch, "b", bad) == [(10, week(2), 5, 0.4, 1.0)]
    assert _arrive(spark, scratch, "c", bad + good) == [(10, week(2), 5, 0.4, 1.0)]  # repeated rows change nothing
    late = _votes(21, 1, [0, 0, 0, 0])  # too few for an alert of their own, but earlier than the alert
    assert _arrive(spark, scratch, "d", late) == []
    edited = _votes(21, 1, [1, 1, None, 0], updated=9)  # a missing vote no longer counts
    assert _arrive(spark, scratch, "e", edited) == [(10, week(2), 5, 0.4, 7 / 8)]
    older = _votes(21, 1, [0, 0, 0, 0], updated=5)
    assert _arrive(spark, scratch, "f", older) == [(10, week(2), 5, 0.4, 7 / 8)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_order_of_equally_new_versions_does_not_matter(spark, scratch, order):
    _arrive(spark, scratch, "a", _votes(1, 0, [1, 1, 1, 1, 1]))
    for vote in order:
        got = _arrive(spark, scratch, f"b{vote}", _votes(11, 2, [vote] * 5))
    assert got == []  # of two versions of one time, the same one counts whichever came first


def test_swing_is_compared_exactly(spark):
    day = datetime.date(2017, 7, 10)
    rows = [(1, day, 10, 5), (1, day + datetime.timedelta(7), 10, 7), (2, day, 10, 5), (2, day + datetime.timedelta(7), 100, 69)]
    found = alerts.score_swings(spark.createDataFrame(rows, alerts.WEEKS_SCHEMA)).collect()
    assert [(r.appid, r.week_share, r.earlier_share) for r in found] == [(1, 0.7, 0.5)]


def test_alerts_equal_sql_over_the_whole_table(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tables.reviews(spark, folder).repartition(4).write.parquet(f"{scratch}/landing/0")
    alerts.start_score_alerts(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=2).awaitTermination()
    assert_same_rows(alerts.read_score_alerts(spark, f"{scratch}/out"), duck(folder).sql(alerts.SCORE_ALERTS_SQL))
