"""How reviews change over time: between scrape runs, and in each game's standing score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.columns import utc_day


def run_change_log(run_reviews: DataFrame) -> DataFrame:
    """One row per run and review that is new, edited, deleted or returned since the run before.

    Every review of the first run is new. Texts and flags compare exactly; two nulls are equal.
    """
    seen = run_reviews.select("recommendationid", "run_no", "appid", "voted_up", "review").dropDuplicates(["recommendationid", "run_no"])
    runs = run_reviews.select("run_no").distinct()
    by_run = Window.orderBy("run_no")  # one row per run
    runs = runs.select("run_no", F.lag("run_no").over(by_run).alias("run_before"), F.lead("run_no").over(by_run).alias("run_after"))
    of_review = Window.partitionBy("recommendationid").orderBy("run_no")
    last = lambda c: F.lag(c).over(of_review)
    rows = seen.join(runs, "run_no").select(
        "*", last("run_no").alias("last_run"), last("voted_up").alias("last_vote"),
        (last("review").eqNullSafe(F.col("review")) & last("voted_up").eqNullSafe(F.col("voted_up"))).alias("same"),
        F.lead("run_no").over(of_review).alias("next_run"),
    )
    followed = F.col("last_run") == F.col("run_before")
    change = F.when(F.col("last_run").isNull(), "new").when(~followed, "returned").when(~F.col("same"), "edited")
    event = lambda run, what, old, new: F.struct(
        F.col(run).alias("run_no"), what.alias("change"), old.cast("int").alias("old_voted_up"), new.cast("int").alias("new_voted_up")
    )
    gone = F.col("run_after").isNotNull() & ~F.col("next_run").eqNullSafe(F.col("run_after"))
    events = F.array(
        event("run_no", change, F.when(followed, F.col("last_vote")), F.col("voted_up")),
        event("run_after", F.when(gone, "deleted"), F.col("voted_up"), F.lit(None)),
    )
    found = rows.select("recommendationid", "appid", F.explode(events).alias("e")).where("e.change is not null")
    return found.select("e.run_no", "recommendationid", "e.change", "appid", "e.old_voted_up", "e.new_voted_up")


def game_score_history(reviews: DataFrame) -> DataFrame:
    """Each game's reviews and positive share as they stood at every month's end.

    A version of a review counts from the month of its update until a later one replaces it. So each
    adds one to its game in the first month and takes one away in the last; running sums of
    these changes are the standing counts.
    """
    month = F.trunc(utc_day("timestamp_updated"), "MM")
    versions = reviews.select("recommendationid", "timestamp_updated", "appid", "voted_up").dropDuplicates(["recommendationid", "timestamp_updated"])
    until = F.lead(month).over(Window.partitionBy("recommendationid").orderBy("timestamp_updated"))
    standing = versions.select("appid", "voted_up", month.alias("month"), until.alias("until")).where(
        "appid is not null and voted_up in (0, 1) and (until is null or until > month)"
    )
    steps = F.array(F.struct("month", F.lit(1).alias("n")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("n")))
    changes = standing.select("appid", "voted_up", F.explode(steps).alias("s")).where("s.month is not null").groupBy("appid", "s.month").agg(
        F.sum("s.n").alias("n"), F.sum(F.col("s.n") * F.col("voted_up")).alias("p")
    )
    end = reviews.agg(F.max(month).alias("end"))
    spans = changes.groupBy("appid").agg(F.min("month").alias("begin")).join(F.broadcast(end))  # one row
    months = spans.select("appid", F.explode(F.expr("sequence(begin, end, interval 1 month)")).alias("month"))
    so_far = Window.partitionBy("appid").orderBy("month")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    counts = months.join(changes, ["appid", "month"], "left").select("appid", "month", total("n").alias("review_count"), total("p").alias("positive_reviews"))
    return counts.withColumn("positive_share", F.try_divide("positive_reviews", "review_count"))


def review_survival(run_reviews: DataFrame) -> DataFrame:
    """How many of a game's reviews of either flag were still online some runs after their first.

    A review remains after k runs when the k-th run after its first, or a later one, saw it. All reviews
    with the same game, flag, first and last run fare alike, so they are counted together.
    """
    seen = run_reviews.groupBy("recommendationid").agg(
        F.min(F.struct("run_no", "appid", "voted_up")).alias("first"), F.max("run_no").alias("last")
    ).where("first.appid is not null and first.voted_up in (0, 1)")
    alike = seen.groupBy("first.appid", "first.voted_up", F.col("first.run_no").alias("first_run"), F.col("last").alias("last_run")).agg(F.count("*").alias("n"))
    runs = run_reviews.select("run_no").distinct()
    order = runs.select("run_no", F.row_number().over(Window.orderBy("run_no")).alias("at"), F.count("*").over(Window.partitionBy()).alias("runs"))  # one row per run
    spans = alike.join(order.withColumnRenamed("run_no", "first_run"), "first_run").join(order.select(F.col("run_no").alias("last_run"), F.col("at").alias("end")), "last_run")
    later = spans.where("at < runs").select("appid", "voted_up", "n", (F.col("end") - F.col("at")).alias("reach"), F.explode(F.expr("sequence(1, int(runs - at))")).alias("runs_later"))
    counts = later.groupBy("appid", "voted_up", "runs_later").agg(
        F.sum("n").alias("review_count"), F.sum(F.when(F.col("reach") >= F.col("runs_later"), F.col("n")).otherwise(0)).alias("remaining")
    )
    return counts.withColumn("remaining_share", F.col("remaining") / F.col("review_count"))


RUN_CHANGE_LOG_SQL = """
WITH r AS (SELECT DISTINCT recommendationid, run_no, appid, voted_up, review FROM run_reviews),
runs AS (SELECT run_no, lag(run_no) OVER (ORDER BY run_no) AS before FROM (SELECT DISTINCT run_no FROM run_reviews)),
first AS (SELECT recommendationid, min(run_no) AS first_run FROM r GROUP BY ALL),
now AS (
  SELECT r.run_no, r.recommendationid, CASE WHEN r.run_no = f.first_run THEN 'new' WHEN o.run_no IS NULL THEN 'returned'
    WHEN o.review IS DISTINCT FROM r.review OR o.voted_up IS DISTINCT FROM r.voted_up THEN 'edited' END AS change,
    r.appid, o.voted_up AS old_voted_up, r.voted_up AS new_voted_up
  FROM r JOIN runs USING (run_no) JOIN first f USING (recommendationid)
  LEFT JOIN r o ON o.recommendationid = r.recommendationid AND o.run_no = runs.before)
SELECT * FROM now WHERE change IS NOT NULL
UNION ALL
SELECT runs.run_no, o.recommendationid, 'deleted', o.appid, o.voted_up, NULL
FROM r o JOIN runs ON runs.before = o.run_no
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.recommendationid = o.recommendationid AND r.run_no = runs.run_no)
"""

GAME_SCORE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT recommendationid, timestamp_updated, appid, voted_up,
    date_trunc('month', make_timestamp(timestamp_updated * 1000000))::DATE AS month FROM reviews),
s AS (SELECT *, lead(month) OVER (PARTITION BY recommendationid ORDER BY timestamp_updated) AS until FROM v),
k AS (SELECT * FROM s WHERE appid IS NOT NULL AND voted_up IN (0, 1) AND (until IS NULL OR until > month)),
g AS (SELECT appid, unnest(generate_series(min(month), (SELECT max(month) FROM v), INTERVAL 1 MONTH))::DATE AS month FROM k GROUP BY appid)
SELECT g.appid, g.month, count(k.appid) AS review_count, count(*) FILTER (k.voted_up = 1) AS positive_reviews,
  count(*) FILTER (k.voted_up = 1) / nullif(count(k.appid), 0) AS positive_share
FROM g LEFT JOIN k ON k.appid = g.appid AND k.month <= g.month AND (k.until IS NULL OR k.until > g.month)
GROUP BY g.appid, g.month
"""

REVIEW_SURVIVAL_SQL = """
WITH runs AS (SELECT run_no, row_number() OVER (ORDER BY run_no) AS k FROM (SELECT DISTINCT run_no FROM run_reviews)),
r AS (SELECT DISTINCT recommendationid, k, appid, voted_up FROM run_reviews JOIN runs USING (run_no)),
f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY recommendationid ORDER BY k) = 1),
l AS (SELECT recommendationid, max(k) AS last FROM r GROUP BY ALL),
s AS (SELECT appid, voted_up, (runs.k - f.k)::INT AS runs_later, last >= runs.k AS remains FROM f JOIN l USING (recommendationid) JOIN runs ON runs.k > f.k
  WHERE appid IS NOT NULL AND voted_up IN (0, 1))
SELECT appid, voted_up, runs_later, count(*) AS review_count, count(*) FILTER (remains) AS remaining, count(*) FILTER (remains) / count(*) AS remaining_share
FROM s GROUP BY ALL
"""
