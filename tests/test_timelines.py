"""Standing scores, bursts and change points, on reviews made up here."""

import datetime
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewscope.functions.timeline import earlier_totals
from reviewscope.operators import timelines
from tests.rows import reviews_df

DAY = 86400


@pytest.mark.parametrize("combine,plain", [(F.sum, sum), (F.max, max)])
def test_earlier_totals_carry_over_days(spark, combine, plain):
    r = random.Random(3)
    rows = [(k, t, r.randint(-5, 5)) for k in (1, 2) for t in r.sample(range(6 * DAY), 40)] + [(3, 5, 1)]
    got = earlier_totals(spark.createDataFrame(rows, "k int, t long, v int"), "k", "t", combine, "v").collect()
    assert len(got) == len(rows)
    for row in got:
        before = [v for k, t, v in rows if k == row.k and t < row.t]
        assert row.v_before == (plain(before) if before else None)


def _review(i, created, updated, vote, appid=10):
    return {"recommendationid": i, "timestamp_created": created, "timestamp_updated": updated, "voted_up": vote, "appid": appid}


def test_score_before_review(spark):
    day = 1000 * DAY
    rows = [
        _review(1, day, day, 1), _review(1, day, day, 1),  # an exact repeat counts once
        _review(1, day, day + 50, 0),  # later edited to a negative one
        _review(2, day + 10, day + 10, 0),
        _review(3, day + 50, day + 50, 1),  # written in the second of the edit, so it doesn't see it
        _review(4, day + 3 * DAY, day + 3 * DAY, None),  # days later
        _review(5, day + 60, day + 60, 1, appid=20), _review(6, day + 60, day + 60, 1, appid=None),
    ]
    got = {r.recommendationid: tuple(r)[4:] for r in timelines.score_before_review(reviews_df(spark, rows)).collect()}
    assert got == {1: (0, 0, None), 2: (1, 1, 1.0), 3: (2, 1, 0.5), 4: (3, 1, 1 / 3), 5: (0, 0, None)}


def test_bursts(spark):
    steady = [_review(i, i * DAY, i * DAY, 1) for i in range(1, 41)]
    burst = [_review(100 + i, 20 * DAY + 60 * i, 20 * DAY + 60 * i, [0, 0, None, 1][i % 4]) for i in range(1, 9)]
    night = [_review(200 + i, 31 * DAY - 40 + 20 * i, 31 * DAY, 0) for i in range(4)]  # around midnight, with the review of that day
    got = timelines.review_bursts(reviews_df(spark, steady + burst + night + [_review(300, 7, 7, 1, appid=20)])).collect()
    assert sorted(tuple(r) for r in got) == [
        (10, 20 * DAY, 20 * DAY + 480, 9, 3 / 7), (10, 31 * DAY - 40, 31 * DAY + 20, 5, 0.2),
    ]


def _by_trying_all(p, q, penalty):
    cost = lambda a, b: -sum(x * math.log(x / (a + b)) for x in (a, b) if x)
    found = []
    for k in range(len(p)):
        for cuts in combinations(range(1, len(p)), k):
            edges = [0, *cuts, len(p)]
            found.append((sum(cost(sum(p[a:b]), sum(q[a:b])) for a, b in zip(edges, edges[1:])) + penalty * k, k, cuts))
    least = min(found)[0]
    return list(min((k, cuts) for total, k, cuts in found if total <= least + timelines.TOLERANCE)[1])


def test_cuts_equal_the_best_of_all(spark):
    r = random.Random(2)
    for _ in range(200):
        size, most = r.randint(1, 8), r.choice([1, 5, 40])
        p = [r.randint(0, most) for _ in range(size)]
        q = [r.randint(0, most) + (x == 0) for x in p]
        if r.random() < 0.3:  # repeating months make ties
            p, q = (p * 4)[:8], (q * 4)[:8]
        penalty = r.choice([0.5, 1, 4])
        assert timelines.best_cuts(np.array(p), np.array(q), penalty) == _by_trying_all(p, q, penalty)


def test_change_points(spark):
    months = [int(datetime.datetime(2020, m, 5, tzinfo=datetime.timezone.utc).timestamp()) for m in (1, 2, 4, 5)]
    rows = [_review(100 * k + i, t, t, int(i % 10 < (9 if k < 2 else 2))) for k, t in enumerate(months) for i in range(20)]
    rows += [_review(900 + i, months[0], months[0], 1, appid=20) for i in range(5)]
    got = timelines.score_change_points(reviews_df(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(10, datetime.date(2020, 4, 1), 40, 0.9, 40, 0.2)]
