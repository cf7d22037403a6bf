"""The incremental summary under any order, repeats and stops; the text classifier's error and its saved model."""

import math
import random

import pytest
from pyspark.ml import PipelineModel

from reviewscope.operators import prediction
from reviewscope.plans import summary
from tests.helpers import assert_same_rows, duck_from_rows
from tests.rows import reviews_df


def _versions(r, n=60):
    row = lambda i, t: {
        "recommendationid": i, "timestamp_updated": t, "appid": r.choice([None, 10, 20, 30]), "voted_up": r.choice([0, 1, None, 2]),
        "author_playtime_at_review": r.choice([None, -1, 5, 100]),
    }
    return [row(i, t) for i in range(n // 4) for t in r.sample(range(50), 4)]


@pytest.mark.parametrize("seed", [1, 2])
def test_summary_ignores_order_repeats_and_stops(spark, scratch, seed):
    r = random.Random(seed)
    rows = _versions(r)
    parts = {f"d{k}": reviews_df(spark, [v for v in rows if v["timestamp_updated"] % 4 == k] + rows[:3]) for k in range(4)}
    want = duck_from_rows(reviews=reviews_df(spark, rows).toPandas()).sql(summary.GAME_SUMMARY_SQL)
    names = r.sample(sorted(parts), 4)
    ordered = {n: parts[n] for n in names}
    assert summary.apply_deliveries(ordered, scratch, most=2) == names[:2]
    # What a stopped delivery had written without a mark stays unread.
    parts[names[2]].limit(0).write.parquet(f"{scratch}/steps/00000002.{names[2]}.stopped/versions")
    if seed == 2:
        summary.merge_versions(spark, scratch)
    assert summary.apply_deliveries(ordered, scratch) == names[2:]
    assert_same_rows(summary.read_summary(spark, scratch), want)
    assert summary.apply_deliveries(ordered, scratch) == []
    assert summary.apply_delivery(parts["d0"], scratch, "again")
    assert_same_rows(summary.read_summary(spark, scratch), want)


def test_summary_before_any_delivery(spark, scratch):
    assert summary.read_summary(spark, scratch).collect() == []


def _loss(rows):
    return -sum(math.log(x.probability if x.voted_up else 1 - x.probability) for x in rows) / len(rows)


@pytest.mark.parametrize("word", ["refund", "好玩"])
def test_a_telling_word_is_learned(spark, scratch, word):
    r = random.Random(4)
    rows = []
    for i in range(1600):
        told = r.random() < 0.4
        text = [r.choice("abcdefghijklmnop") * 3 for _ in range(6)] + [word.upper()] * told
        r.shuffle(text)
        rows.append({"voted_up": int(told), "review": ("" if word == "好玩" else " ").join(text) + "!", "timestamp_created": i})
    reviews = reviews_df(spark, rows)
    scored = prediction.predict_recommendation(reviews, 1200, f"{scratch}/model").collect()
    share = 0.4
    assert len(scored) == 400 and _loss(scored) < -0.5 * (share * math.log(share) + (1 - share) * math.log(1 - share))
    again = prediction.score_recommendation(prediction.rated_texts(reviews).where("timestamp_created >= 1200"), PipelineModel.load(f"{scratch}/model"))
    assert {x.recommendationid: x.probability for x in again.collect()} == {x.recommendationid: x.probability for x in scored}


@pytest.mark.parametrize("votes,low,high", [([], 0.5, 0.5), ([1] * 5, 0.9, 1), ([0] * 5, 0, 0.1)])
def test_one_sided_learning_rows(spark, scratch, votes, low, high):
    rows = [{"voted_up": v, "review": f"text {i}", "timestamp_created": 1} for i, v in enumerate(votes)] + [{"voted_up": 1, "timestamp_created": 9}]
    got = prediction.predict_recommendation(reviews_df(spark, rows), 5, f"{scratch}/model").collect()
    assert len(got) == 1 and low <= got[0].probability <= high and 0 < got[0].probability < 1
