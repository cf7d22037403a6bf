"""Commands for a look at a table and for the upkeep of stored ones."""

from reviewscope.plans import cli
from reviewscope.plans.upsert import current_table
from reviewscope.streaming import alerts, jobs
from tests.rows import reviews_df


def test_look_at_a_table(spark, scratch, capsys):
    reviews_df(spark, [{"game": g} for g in ("A", "B", "B", 'say "C", D')]).write.parquet(f"{scratch}/r.parquet")
    assert cli.main(["top-titles", f"{scratch}/r.parquet", f"{scratch}/top", "--k", "2"]) == 0
    top = spark.read.option("header", "true").csv(f"{scratch}/top").collect()
    assert sorted(tuple(r) for r in top) == [("A", "1"), ("B", "2")]
    assert cli.main(["preview", f"{scratch}/r.parquet", "--rows", "1"]) == 0
    assert "recommendationid: long" in capsys.readouterr().out
    assert cli.main(["file-inventory", f"{scratch}/top", f"{scratch}/files"]) == 0
    assert [r.line_count for r in spark.read.option("header", "true").csv(f"{scratch}/files").collect()] == ["3"]


def test_upsert_and_compact(spark, scratch):
    reviews_df(spark, [{"voted_up": 0}, {"recommendationid": 1, "timestamp_updated": 1600000000}]).write.parquet(f"{scratch}/r.parquet")
    for _ in range(2):
        assert cli.main(["upsert", f"{scratch}/r.parquet", f"{scratch}/table", "--delivery", "first"]) == 0
    assert cli.main(["compact", f"{scratch}/table"]) == 0
    assert [r.voted_up for r in current_table(spark, f"{scratch}/table").collect()] == [1]


def test_streams_and_their_snapshots(spark, scratch):
    reviews_df(spark, [{}, {}, {"appid": 20}]).write.parquet(f"{scratch}/landing/a")
    landing = f"{scratch}/landing/*"
    assert cli.main(["stream-aggregate", landing, f"{scratch}/games", f"{scratch}/c1", "--name", "counts_by_game"]) == 0
    assert cli.main(["compact-stream", f"{scratch}/games", "--name", "counts_by_game"]) == 0
    found = jobs.read_aggregate(spark, "counts_by_game", f"{scratch}/games").select("appid", "review_count").collect()
    assert sorted(tuple(r) for r in found) == [(10, 2), (20, 1)]
    assert cli.main(["stream-alerts", landing, f"{scratch}/alerts", f"{scratch}/c2"]) == 0
    assert alerts.read_score_alerts(spark, f"{scratch}/alerts").count() == 0
