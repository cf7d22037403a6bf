"""What a game's reviews look like along its time: standing scores, bursts and lasting changes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.columns import utc_day
from reviewscope.functions.timeline import earlier_totals
from reviewscope.operators.versions import latest_versions
from reviewscope.session import materialize


def score_before_review(reviews: DataFrame) -> DataFrame:
    """The review score that each review's game showed just before the review was written.

    A version of a review counts for its game from its own time until the next version's. Each
    such change is a point in its game's time, and the score is the sum of all earlier points.
    """
    versions = reviews.select("recommendationid", "timestamp_updated", "appid", "timestamp_created", "voted_up")
    versions = versions.dropDuplicates(["recommendationid", "timestamp_updated"])
    of_review = Window.partitionBy("recommendationid").orderBy("timestamp_updated")
    versions = materialize(versions.select(
        "*", F.lead("timestamp_updated").over(of_review).alias("until"), F.lag("timestamp_updated").over(of_review).isNull().alias("first")
    ))
    point = lambda time, sign: F.struct(F.col(time).alias("at"), F.lit(sign).alias("n"), (sign * F.col("voted_up")).alias("p"))
    steps = versions.where("appid is not null and voted_up in (0, 1)").select("appid", F.explode(F.array(point("timestamp_updated", 1), point("until", -1))).alias("s"))
    asked = versions.where("first and appid is not null")
    points = steps.where("s.at is not null").select("appid", "s.*").unionAll(asked.select("appid", "timestamp_created", F.lit(0), F.lit(0)))
    points = materialize(points.groupBy("appid", "at").agg(F.sum("n").alias("n"), F.sum("p").alias("p")))
    scores = earlier_totals(points, "appid", "at", F.sum, "n", "p")
    n, p = (F.coalesce(c, F.lit(0)) for c in ("n_before", "p_before"))
    scores = scores.select("appid", F.col("at").alias("timestamp_created"), n.alias("reviews_before"), p.alias("positive_before"))
    return asked.join(scores, ["appid", "timestamp_created"]).select(
        "recommendationid", "appid", "timestamp_created", "voted_up", "reviews_before", "positive_before",
        F.try_divide("positive_before", "reviews_before").alias("share_before"),
    )


def review_bursts(reviews: DataFrame, closeness: float = 0.25, min_reviews: int = 5) -> DataFrame:
    """Spells in which a game's reviews follow each other closely.

    Two neighbours are close if no more than ``closeness`` times the game's mean gap lies between.
    A burst is a longest run of close neighbours with at least ``min_reviews`` reviews.
    """
    latest = latest_versions(reviews.select("recommendationid", "timestamp_updated", "appid", "timestamp_created", "voted_up"))
    flags = [F.count_if(F.col("voted_up") == v).alias(c) for v, c in ((1, "up"), (0, "down"))]
    seconds = materialize(latest.where("appid is not null").groupBy("appid", F.col("timestamp_created").alias("at")).agg(F.count("*").alias("n"), *flags))
    games = seconds.groupBy("appid").agg((F.max("at") - F.min("at")).alias("span"), (F.sum("n") - 1).alias("gaps"))
    gap = (F.col("at") - F.col("at_before")).cast("decimal(19,0)") * F.col("gaps")
    close = gap <= F.lit(str(closeness)).cast("decimal(18,9)") * F.col("span")  # exact in decimals
    marked = earlier_totals(seconds, "appid", "at", F.max, "at").join(games, "appid")
    marked = materialize(marked.select(*seconds.columns, F.when(close, 0).otherwise(1).alias("begins")))
    runs = earlier_totals(marked, "appid", "at", F.sum, "begins")
    run = (F.coalesce("begins_before", F.lit(0)) + F.col("begins")).alias("run")
    found = runs.groupBy("appid", run).agg(
        F.min("at").alias("burst_start"), F.max("at").alias("burst_end"), F.sum("n").alias("review_count"), F.sum("up").alias("up"), F.sum("down").alias("down")
    )
    share = F.try_divide("up", F.col("up") + F.col("down")).alias("positive_share")
    return found.where(F.col("review_count") >= min_reviews).select("appid", "burst_start", "burst_end", "review_count", share)


TOLERANCE = 1e-6


def best_cuts(positive: np.ndarray, negative: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series of counts into spells of steady share, at the least total cost.

    A spell costs the negative log-likelihood of its own share, and each cut ``penalty``. Of the
    choices within TOLERANCE of the least cost, the one with fewest and then earliest cuts counts.
    """
    m = len(positive)
    p, q = (np.concatenate([[0.0], np.cumsum(x)]) for x in (positive, negative))
    up, down = p[None, :] - p[:, None], q[None, :] - q[:, None]  # of the spell from i up to j
    with np.errstate(divide="ignore", invalid="ignore"):
        loss = lambda part: np.where(part > 0, part * np.log(part / (up + down)), 0.0)
        cost = np.where(np.arange(m + 1)[None, :] > np.arange(m + 1)[:, None], -(loss(up) + loss(down)), np.inf)
    least = np.zeros(m + 1)  # of the series from i on, with any number of cuts
    for i in range(m - 1, -1, -1):
        least[i] = min(cost[i, m], (cost[i, i + 1 : m] + penalty + least[i + 1 : m]).min(initial=np.inf))
    bound = least[0] + TOLERANCE
    rest = [cost[:, m]]  # the same with exactly 0, 1, ... cuts, penalties left out
    while rest[-1][0] + penalty * (len(rest) - 1) > bound:
        rest.append((cost + np.append(rest[-1][:m], np.inf)).min(axis=1))
    cuts, spent = [], penalty * (len(rest) - 1)
    for left in reversed(rest[:-1]):
        at = cuts[-1] if cuts else 0
        cuts.append(int(np.argmax(spent + cost[at, :m] + left[:m] <= bound)))
        spent += cost[at, cuts[-1]]
    return cuts


def score_change_points(reviews: DataFrame, penalty: float = 4.0) -> DataFrame:
    """The months from which a game's positive share differs for good from that before.

    Every game's monthly counts, a row a month, are cut where the gain in likelihood outweighs ``penalty``.
    """
    latest = latest_versions(reviews.select("recommendationid", "timestamp_updated", "appid", "timestamp_created", "voted_up"))
    month = F.trunc(utc_day("timestamp_created"), "MM").alias("month")
    months = latest.where("appid is not null and voted_up in (0, 1)").groupBy("appid", month).agg(F.sum("voted_up").alias("p"), F.count("*").alias("n"))

    games = months.groupBy("appid").agg(F.sort_array(F.collect_list(F.struct("month", "p", "n"))).alias("months"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for game in batch.to_pylist():
                p, n = (np.array([m[c] for m in game["months"]]) for c in ("p", "n"))
                cuts = best_cuts(p, n - p, penalty)
                p, n = np.add.reduceat(p, [0, *cuts]).tolist(), np.add.reduceat(n, [0, *cuts]).tolist()
                rows += [(game["appid"], game["months"][at]["month"], n[k], p[k] / n[k], n[k + 1], p[k + 1] / n[k + 1]) for k, at in enumerate(cuts)]
            names = ["appid", "month", "reviews_before", "share_before", "reviews_after", "share_after"]
            kinds = [pa.int32(), pa.date32(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names)

    return games.mapInArrow(cut, "appid int, month date, reviews_before long, share_before double, reviews_after long, share_after double")


SCORE_BEFORE_REVIEW_SQL = """
WITH v AS (SELECT DISTINCT recommendationid, timestamp_updated AS since, appid, timestamp_created, voted_up FROM reviews),
s AS (SELECT *, lead(since) OVER w AS until, lag(since) OVER w IS NULL AS first FROM v WINDOW w AS (PARTITION BY recommendationid ORDER BY since)),
q AS (SELECT * FROM s WHERE first AND appid IS NOT NULL)
SELECT q.recommendationid, q.appid, q.timestamp_created, q.voted_up, count(s.appid) AS reviews_before, count(*) FILTER (s.voted_up = 1) AS positive_before,
  count(*) FILTER (s.voted_up = 1) / nullif(count(s.appid), 0) AS share_before
FROM q LEFT JOIN s ON s.appid = q.appid AND s.voted_up IN (0, 1) AND s.since < q.timestamp_created AND (s.until IS NULL OR s.until >= q.timestamp_created)
GROUP BY ALL
"""

REVIEW_BURSTS_SQL = """
WITH l AS (SELECT DISTINCT recommendationid, appid, timestamp_created AS t, voted_up FROM reviews r
  WHERE appid IS NOT NULL AND timestamp_updated = (SELECT max(timestamp_updated) FROM reviews x WHERE x.recommendationid = r.recommendationid)),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY appid ORDER BY t) AS gap, max(t) OVER (PARTITION BY appid) - min(t) OVER (PARTITION BY appid) AS span,
  count(*) OVER (PARTITION BY appid) AS n FROM l),
b AS (SELECT *, sum(CASE WHEN gap::HUGEINT * (n - 1) * 4 <= span THEN 0 ELSE 1 END) OVER (PARTITION BY appid ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT appid, min(t) AS burst_start, max(t) AS burst_end, count(*) AS review_count,
  count(*) FILTER (voted_up = 1) / nullif(count(*) FILTER (voted_up IN (0, 1)), 0) AS positive_share
FROM b GROUP BY appid, run HAVING count(*) >= 5
"""
