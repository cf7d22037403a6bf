"""Alerts while reviews stream in: weeks in which a game's score swings away from its earlier score.

The stream keeps the newest version of every review. A version that replaces an older one
withdraws what that one had counted, so rows may arrive late, repeated or edited. Each micro-batch
adds its changes to the weekly counts and then judges only the games that it touched.

The output folder holds three logs of micro-batches: ``versions`` (new versions, each with the one that it
replaces), ``weeks`` (changes of weekly counts) and ``alerts`` (alerts raised, changed or withdrawn). A
replayed batch overwrites its own part of them, and reads only what earlier batches left.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.functions.columns import utc_day
from reviewscope.streaming import jobs

WEEK = ["appid", "week_start"]
WEEKS_SCHEMA = (
    T.StructType().add("appid", T.IntegerType()).add("week_start", T.DateType()).add("review_count", T.LongType()).add("positive_reviews", T.LongType())
)
ALERTS_SCHEMA = (
    T.StructType().add("appid", T.IntegerType()).add("week_start", T.DateType()).add("review_count", T.LongType())
    .add("week_share", T.DoubleType()).add("earlier_share", T.DoubleType())
)
VERSION_SCHEMA = (
    T.StructType().add("timestamp_updated", T.LongType()).add("appid", T.IntegerType()).add("week_start", T.DateType()).add("voted_up", T.IntegerType())
)
VERSIONS_SCHEMA = T.StructType().add("recommendationid", T.LongType()).add("new", VERSION_SCHEMA)
MERGE_EVERY = 50  # micro-batches after which the logs are merged into a snapshot


def newer_versions(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """(recommendationid, new, old): reviews of which a newer version arrived than the known one, if any."""
    newest = arrived.groupBy("recommendationid").agg(F.max(F.struct(*VERSION_SCHEMA.fieldNames())).alias("new"))
    before = known.select(F.col("recommendationid").alias("id"), F.col("new").alias("old"))
    both = newest.join(before, F.col("recommendationid").eqNullSafe(F.col("id")), "left")
    return both.where("old IS NULL OR new > old").select("recommendationid", "new", "old")


def week_changes(versions: DataFrame) -> DataFrame:
    """What new versions add to the weekly counts of games, less what the old ones had counted."""
    one = lambda name, sign: F.struct(F.col(name).alias("version"), F.lit(sign).cast("long").alias("sign"))
    counted = versions.select(F.inline(F.array(one("new", 1), one("old", -1)))).select("version.*", "sign")
    sums = F.sum("sign").alias("review_count"), F.sum(F.col("sign") * F.col("voted_up")).alias("positive_reviews")
    return counted.where("appid IS NOT NULL AND voted_up IN (0, 1)").groupBy(*WEEK).agg(*sums).where("review_count <> 0 OR positive_reviews <> 0")


def versions_with_week(reviews: DataFrame) -> DataFrame:
    """The columns that alerts depend on; weeks begin on Monday, 00:00 UTC."""
    day = utc_day("timestamp_created")
    return reviews.select(
        F.col("recommendationid").cast("long").alias("recommendationid"), F.col("timestamp_updated").cast("long").alias("timestamp_updated"), F.col("appid").cast("int").alias("appid"),
        F.date_sub(day, F.weekday(day)).alias("week_start"), F.col("voted_up").cast("int").alias("voted_up"),
    )


def score_swings(weeks: DataFrame, min_reviews: int = 5, swing: float = 0.2) -> DataFrame:
    """Weeks whose positive share is at least ``swing`` away from that of all the game's earlier weeks.

    Both sides need ``min_reviews`` reviews. The shares are compared as exact fractions.
    """
    earlier = Window.partitionBy("appid").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    n, up = F.col("review_count"), F.col("positive_reviews")
    totals = weeks.where("review_count > 0").select("*", F.sum(n).over(earlier).alias("n0"), F.sum(up).over(earlier).alias("up0"))
    apart = F.abs(up * F.col("n0") - F.col("up0") * n) >= F.lit(Decimal(str(swing))) * (n * F.col("n0"))
    return totals.where((n >= min_reviews) & (F.col("n0") >= min_reviews) & apart).select(
        *WEEK, "review_count", (up / n).alias("week_share"), (F.col("up0") / F.col("n0")).alias("earlier_share")
    )


def _alert_writer(out_dir: str, min_reviews: int, swing: float):
    versions_dir, weeks_dir, alerts_dir = (f"{out_dir.rstrip('/')}/{log}" for log in ("versions", "weeks", "alerts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = lambda last: jobs.read_latest(spark, versions_dir, ["recommendationid"], VERSIONS_SCHEMA, last)
        weeks = lambda last: jobs.read_summed(spark, weeks_dir, WEEK, WEEKS_SCHEMA, last)
        alerts = lambda last: jobs.read_latest(spark, alerts_dir, WEEK, ALERTS_SCHEMA, last)
        if batch_id and batch_id % MERGE_EVERY == 0:
            jobs.compact_output(spark, versions_dir, versions, upto=batch_id - 1)
            jobs.compact_output(spark, weeks_dir, weeks, upto=batch_id - 1)
            jobs.compact_output(spark, alerts_dir, alerts, upto=batch_id - 1)

        arrived, part = (f"{log}/changes/{jobs.BATCH_ID}={batch_id}" for log in (versions_dir, weeks_dir))
        newer_versions(batch, versions(batch_id - 1)).write.mode("overwrite").parquet(arrived)
        week_changes(spark.read.parquet(arrived)).write.mode("overwrite").parquet(part)
        games = spark.read.schema(WEEKS_SCHEMA).parquet(part).select("appid").distinct()
        now = score_swings(weeks(batch_id).join(games, "appid", "left_semi"), min_reviews, swing)
        before = alerts(batch_id - 1).where("review_count IS NOT NULL").join(games, "appid", "left_semi")
        values = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in ALERTS_SCHEMA.fieldNames()[2:]])
        changed = now.alias("now").join(before.alias("before"), WEEK, "full").where(~values("now").eqNullSafe(values("before")))
        changed.select(*WEEK, "now.review_count", "now.week_share", "now.earlier_share").write.mode("overwrite").parquet(
            f"{alerts_dir}/changes/{jobs.BATCH_ID}={batch_id}"
        )

    return write


def start_score_alerts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    min_reviews: int = 5,
    swing: float = 0.2,
):
    """Start the alerts over a landing folder; started again with the same folders, it goes on where it stopped."""
    arriving = versions_with_week(jobs.read_landing(spark, landing_dir, files_per_batch=files_per_batch))
    writer = arriving.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_alert_writer(out_dir, min_reviews, swing))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def read_score_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that stand now: one row per game and week."""
    return jobs.read_latest(spark, f"{out_dir.rstrip('/')}/alerts", WEEK, ALERTS_SCHEMA).where("review_count IS NOT NULL")


SCORE_ALERTS_SQL = """
WITH latest AS (SELECT DISTINCT recommendationid, appid, voted_up, timestamp_created FROM reviews r
  WHERE timestamp_updated = (SELECT max(timestamp_updated) FROM reviews x WHERE x.recommendationid = r.recommendationid)),
weeks AS (SELECT appid, date_trunc('week', make_timestamp(timestamp_created * 1000000))::DATE AS week_start, count(*) AS n, sum(voted_up) AS up
  FROM latest WHERE appid IS NOT NULL AND voted_up IN (0, 1) GROUP BY ALL),
totals AS (SELECT *, sum(n) OVER w AS n0, sum(up) OVER w AS up0 FROM weeks
  WINDOW w AS (PARTITION BY appid ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT appid, week_start, n AS review_count, up / n AS week_share, up0 / n0 AS earlier_share
FROM totals WHERE n >= 5 AND n0 >= 5 AND abs(up * n0 - up0 * n) * 5 >= n * n0
"""
