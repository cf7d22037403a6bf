"""Plan shape: pushdown, pruning, one source scan per multi-output job, no Python UDFs."""

import os

import pytest

from reviewscope import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_clean_filters_reach_the_scan(spark, tables_dir):
    plan = _plan(q.run_clean_reviews(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(author_playtime_at_review)" in plan
    assert "GreaterThanOrEqual(author_playtime_at_review,0)" in plan


def test_playtime_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(q.run_playtime_by_game(spark, tables_dir))
    assert "review:string" not in plan and "ReadSchema: struct<recommendationid:bigint,appid:int,game:string" in plan


@pytest.mark.parametrize("run", [
    q.run_combined_report, q.run_playtime_report, q.run_length_report, q.run_game_length_study,
    q.run_join_length_histograms, q.run_union_length_histograms,
])
def test_multi_output_jobs_scan_once(spark, tables_dir, run):
    # Every output is derived from one checkpointed aggregate: no further source scans.
    plan = _plan(run(spark, tables_dir))
    assert "FileScan" not in plan and "ExistingRDD" in plan


def test_no_python_udfs(spark, tables_dir):
    runs = [getattr(q, n) for n in dir(q) if n.startswith("run_") and n not in ("run_review_upsert",)]
    for run in runs:
        plan = _plan(run(spark, tables_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, run.__name__


def _latest(spark, tables_dir):
    from reviewscope.operators import versions

    return versions.latest_review_versions(spark.read.parquet(os.path.join(tables_dir, "reviews.parquet")))


@pytest.mark.parametrize(
    "run",
    [
        q.run_playtime_by_game,
        q.run_length_stats_by_game,
        _latest,
        q.run_changed_verdicts_by_game,
    ],
)
def test_per_key_work_is_combined_before_the_shuffle(spark, tables_dir, run):
    # A hot key (one game with a third of the rows) reaches the shuffle as one partial
    # row per map task, never as its raw rows.
    plan = run(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan
