"""Streams: results after every file has landed equal the batch results, across a restart."""

import time

import pytest

from reviewscope.operators import versions
from reviewscope.plans import ingest
from reviewscope.streaming import jobs
from tests.rows import reviews_df

DAY = 86400


def _land(df, landing, n):
    for i in range(n):
        df.filter(f"recommendationid % {n} = {i}").coalesce(1).write.parquet(f"{landing}/{i:03d}")
        time.sleep(0.01)


def _stop_after_first(q):
    deadline = time.time() + 60
    while time.time() < deadline and not any(p.get("numInputRows", 0) > 0 for p in q.recentProgress):
        time.sleep(0.1)
    q.stop()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def sample(spark):
    rows = [
        {"appid": (i % 5) or None, "language": ["english", "English", None][i % 3], "voted_up": [0, 1, 1, -1, None][i % 5],
         "review": "x" * (i % 11), "timestamp_created": 1500000000 + (i % 13) * DAY - (300 * DAY if i % 17 == 0 else 0),
         "timestamp_updated": 1600000000 + i}
        for i in range(200)
    ]
    return reviews_df(spark, rows)


def test_late_rows_count_in_their_day(spark, scratch):
    base = 1600000000
    early = reviews_df(spark, [{"timestamp_created": base + i * DAY, "recommendationid": i} for i in range(5)])
    late = reviews_df(spark, [{"timestamp_created": base - 900 * DAY, "recommendationid": 100}])
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    early.coalesce(1).write.parquet(f"{landing}/000")
    jobs.start_aggregate_stream(spark, "daily_counts", f"{landing}/*", out, ckpt).awaitTermination()
    late.coalesce(1).write.parquet(f"{landing}/001")
    jobs.start_aggregate_stream(spark, "daily_counts", f"{landing}/*", out, ckpt).awaitTermination()
    got = jobs.read_aggregate(spark, "daily_counts", out)
    assert got.count() == 6 and got.agg({"review_count": "sum"}).first()[0] == 6


def test_latest_reviews_stream(spark, scratch, sample):
    versions_df = sample.unionByName(sample.selectExpr(*[c if c != "timestamp_updated" else "timestamp_updated - 5 AS timestamp_updated" for c in sample.columns]))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(versions_df, landing, 3)
    _stop_after_first(jobs.start_latest_reviews_stream(spark, f"{landing}/*", out, ckpt, available_now=False))
    jobs.start_latest_reviews_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    assert _rows(jobs.read_latest_reviews(spark, out)) == _rows(versions.latest_review_versions(versions_df))


def test_export_stream_equals_batch_ingest(spark, scratch, data_root):
    records = spark.read.parquet(f"{data_root}/sf0.001/export_lines.parquet")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    records.repartition(3, "line_no").write.parquet(f"{landing}/000")
    _stop_after_first(jobs.start_export_stream(spark, f"{landing}/*", out, ckpt, available_now=False))
    jobs.start_export_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    streamed = jobs.read_stream_ingested(spark, out)
    batch = ingest.export_ingest(records, f"{scratch}/batch")
    assert _rows(streamed) == _rows(batch)


def test_replayed_batch_overwrites_its_partial_output(spark, scratch, sample):
    # A failed attempt may leave rows in a micro-batch's folder before its commit; the
    # replay of that batch id must replace them, not add to them.
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(sample, landing, 3)
    junk = jobs.daily_counts(sample).limit(3)
    junk.write.parquet(f"{out}/changes/batch_id=1")
    jobs.start_aggregate_stream(spark, "daily_counts", f"{landing}/*", out, ckpt).awaitTermination()
    assert _rows(jobs.read_aggregate(spark, "daily_counts", out)) == _rows(jobs.daily_counts(sample))


def test_daily_counts_any_arrival_order(spark, scratch, sample):
    # Newest rows first, oldest last: every row still counts in its own day.
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    bounds = [r[0] for r in sample.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY timestamp_created)").collect()]
    sample.filter(sample.timestamp_created >= bounds[0]).coalesce(1).write.parquet(f"{landing}/000")
    time.sleep(0.01)
    sample.filter(sample.timestamp_created < bounds[0]).coalesce(1).write.parquet(f"{landing}/001")
    jobs.start_aggregate_stream(spark, "daily_counts", f"{landing}/*", out, ckpt).awaitTermination()
    assert _rows(jobs.read_aggregate(spark, "daily_counts", out)) == _rows(jobs.daily_counts(sample))


@pytest.mark.parametrize("name", ["counts_by_game", "daily_counts"])
def test_compaction_between_runs(spark, scratch, sample, name):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    first = sample.filter("recommendationid % 2 = 0")
    first.coalesce(1).write.parquet(f"{landing}/000")
    jobs.start_aggregate_stream(spark, name, f"{landing}/*", out, ckpt).awaitTermination()
    snap = jobs.compact_aggregate(spark, name, out)
    assert snap is not None and jobs.compact_aggregate(spark, name, out) == snap
    sample.filter("recommendationid % 2 = 1").coalesce(1).write.parquet(f"{landing}/001")
    jobs.start_aggregate_stream(spark, name, f"{landing}/*", out, ckpt).awaitTermination()
    build = jobs.STREAM_AGGREGATES[name][0]
    assert _rows(jobs.read_aggregate(spark, name, out)) == _rows(build(sample))


@pytest.mark.parametrize("name", ["counts_by_game", "daily_counts", "latest"])
def test_compaction_while_a_batch_lands(spark, scratch, sample, name):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"

    def land(part):
        sample.filter(f"recommendationid % 2 = {part}").coalesce(1).write.parquet(f"{landing}/00{part}")
        if name == "latest":
            jobs.start_latest_reviews_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
        else:
            jobs.start_aggregate_stream(spark, name, f"{landing}/*", out, ckpt).awaitTermination()

    def read(last=None):
        return jobs.read_latest_reviews(spark, out, last) if name == "latest" else jobs.read_aggregate(spark, name, out, last)

    def read_late(last):
        land(1)  # the stream goes on between the choice of the batch and the reading
        return read(last)

    land(0)
    jobs.compact_output(spark, out, read_late)
    build = versions.latest_review_versions if name == "latest" else jobs.STREAM_AGGREGATES[name][0]
    assert _rows(read()) == _rows(build(sample))


def test_latest_reviews_compaction(spark, scratch, sample):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(sample, landing, 2)
    jobs.start_latest_reviews_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    jobs.compact_latest_reviews(spark, out)
    newer = sample.selectExpr(*[c if c != "timestamp_updated" else "timestamp_updated + 5 AS timestamp_updated" for c in sample.columns])
    newer.coalesce(1).write.parquet(f"{landing}/zzz")
    jobs.start_latest_reviews_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    assert _rows(jobs.read_latest_reviews(spark, out)) == _rows(versions.latest_review_versions(sample.unionByName(newer)))


CHILD = """
import sys, time
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from reviewscope.streaming import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
q = jobs.start_aggregate_stream(spark, {name!r}, {landing!r}, {out!r}, {ckpt!r}, available_now=False)
time.sleep(600)
"""


@pytest.mark.parametrize("name", ["counts_by_game", "daily_counts"])
def test_restart_after_the_process_is_killed(spark, scratch, sample, name):
    import os
    import signal
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(sample, landing, 12)
    code = CHILD.format(root=root, name=name, landing=f"{landing}/*", out=out, ckpt=ckpt)
    child = subprocess.Popen([sys.executable, "-c", code], stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    try:
        deadline = time.time() + 180
        while time.time() < deadline:
            done = [d for d in os.listdir(f"{out}/changes")] if os.path.isdir(f"{out}/changes") else []
            if len(done) >= 3:
                break
            time.sleep(0.2)
        assert len(done) >= 3, "the stream never got going"
    finally:
        # Kill the whole driver (the Python process and the JVM it launched) with no
        # clean shutdown, so a micro-batch may be cut off midway.
        out_ps = subprocess.run(["ps", "-o", "pid=", "--ppid", str(child.pid)], capture_output=True, text=True)
        jvms = [int(p) for p in out_ps.stdout.split()]
        for pid in [child.pid, *jvms]:
            try:
                os.kill(pid, signal.SIGKILL)
            except ProcessLookupError:
                pass
        child.wait(timeout=60)
    jobs.start_aggregate_stream(spark, name, f"{landing}/*", out, ckpt).awaitTermination()
    build = jobs.STREAM_AGGREGATES[name][0]
    assert _rows(jobs.read_aggregate(spark, name, out)) == _rows(build(sample))
