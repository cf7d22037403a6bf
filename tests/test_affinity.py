"""Similar and suggested games, on recommendations made up here."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from reviewscope.operators import affinity
from tests.rows import reviews_df


@pytest.mark.parametrize("part", [2, 500])
def test_shared_fans_equal_all_pairs(spark, monkeypatch, part):
    """Also when the games of an author are dealt over several tasks."""
    monkeypatch.setattr(affinity, "GAMES_PER_PART", part)
    r = random.Random(1)
    likes = {(a, g) for a in range(12) for g in range(15) if r.random() < 0.3} | {(99, g) for g in range(15)}
    fans = defaultdict(set)
    for author, game in likes:
        fans[game].add(author)
    want = {(a, b): len(fans[a] & fans[b]) for a, b in combinations(range(15), 2) if fans[a] & fans[b]}
    got = affinity.shared_fans(spark.createDataFrame(sorted(likes), "author_steamid long, appid int")).collect()
    assert {(x.a, x.b): x.shared_fans for x in got} == want and len(got) == len(want)


def test_suggestions_leave_out_reviewed_games(spark):
    likes = [(a, g) for a in (1, 2, 3) for g in (10, 20, 30)] + [(4, 10), (5, 10)]
    rows = [{"author_steamid": a, "appid": g, "voted_up": 1} for a, g in likes] + [{"author_steamid": 4, "appid": 20, "voted_up": 0}]
    got = {(r.author_steamid, r.rank): (r.appid, r.score) for r in affinity.suggest_games(reviews_df(spark, rows)).collect()}
    # Three of the five fans of 10 share it with 20 and with 30; author 4 has judged 20 already.
    assert got == {(4, 1): (30, 0.6), (5, 1): (20, 0.6), (5, 2): (30, 0.6)}


def test_suggestions_are_ranked_where_they_are_added_up(spark):
    likes = [(a, g) for a in (1, 2, 3) for g in (10, 20, 30)] + [(4, 10), (4, 10), (None, 10), (4, None)]
    rows = [{"author_steamid": a, "appid": g, "voted_up": 1} for a, g in likes]
    rows += [{"author_steamid": 4, "appid": 20, "voted_up": None}, {"author_steamid": 5, "appid": 10, "voted_up": 0}, {"author_steamid": None, "appid": 30}]
    found = affinity.suggest_games(reviews_df(spark, rows))
    assert [tuple(r) for r in found.collect()] == [(4, 1, 30, 0.75)]  # three of the four fans of 10 share it with 30
    plan = affinity.suggest_games(reviews_df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("HashAggregate") < plan.index("Exchange")  # from the result down to its sources
