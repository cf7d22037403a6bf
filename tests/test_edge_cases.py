"""Hand-written rows for each rule the jobs decide on."""

import math

from reviewscope.operators import cleaning, cohorts, games, lengths, versions
from reviewscope.plans import reports
from tests.rows import reviews_df


def test_clean_rule_flags_and_playtime(spark):
    df = reviews_df(
        spark,
        [{"voted_up": v} for v in (-1, 0, 1, 2, None)]
        + [{"author_playtime_at_review": p} for p in (-1, 0, None)]
        + [{"appid": None}],
    )
    kept = cleaning.clean_reviews(df).collect()
    assert sorted(r.voted_up for r in kept if r.author_playtime_at_review == 60) == [-1, 0, 1]
    assert sum(1 for r in kept if r.author_playtime_at_review == 0) == 1
    rej = {r.recommendationid: r.reason for r in cleaning.rejected_reviews(df).collect()}
    assert rej == {4: "bad_vote", 5: "bad_vote", 6: "negative_playtime", 8: "null_playtime", 9: "null_appid"}
    assert len(kept) + len(rej) == df.count()


def test_threshold_and_ties(spark):
    rows = [{"appid": 1, "game": "A"}] * 999 + [{"appid": 2, "game": "B"}] * 1000
    top = games.top_games_by_reviews(reviews_df(spark, rows), k=30, min_reviews=1000).collect()
    assert [r.appid for r in top] == [2]
    tie = reviews_df(spark, [{"appid": 3, "game": None}, {"appid": 3, "game": "Z"}, {"appid": 1, "game": "Y"}])
    order = [(r.appid, r.game) for r in games.top_games_by_playtime(tie, k=5, min_reviews=1).collect()]
    assert order == [(1, "Y"), (3, None), (3, "Z")]


def test_playtime_mean_and_id_count(spark):
    rows = reviews_df(
        spark,
        [
            {"author_playtime_at_review": 60, "recommendationid": 5},
            {"author_playtime_at_review": 180, "recommendationid": None},
        ],
        base=False,
    )
    rows = rows.fillna({"appid": 10, "voted_up": 1, "timestamp_created": 1, "timestamp_updated": 1})
    (r,) = games.playtime_by_game(rows).collect()
    assert r.avg_playtime_hours == 2.0 and r.review_count == 1


def test_shared_titles(spark):
    df = reviews_df(spark, [{"appid": 1, "game": "Same"}, {"appid": 2, "game": "Same"}])
    assert games.count_by_game(df).count() == 1
    assert games.playtime_by_game(df).count() == 2
    conflicts = {(r.appid, r.game) for r in games.game_title_conflicts(df).collect()}
    assert conflicts == {(1, "Same"), (2, "Same")}


def test_length_bounds_and_code_points(spark):
    texts = ["", "a", "x" * 8000, "x" * 8001, None, "a\U0001F600", "a ", "é"]
    df = reviews_df(spark, [{"review": t} for t in texts])
    lens = [r.review_length for r in lengths.review_lengths(df).collect()]
    assert lens == [0, 1, 8000, 8001, None, 2, 2, 2]
    kept = sorted(r.review_length for r in cohorts.study_cohort(df, [10]).collect())
    assert kept == [1, 2, 2, 2, 8000]


def test_one_sided_lengths(spark):
    df = reviews_df(spark, [{"review": "abc", "voted_up": 1}, {"review": "ab", "voted_up": 0}, {"review": "ab", "voted_up": 1}])
    pos, neg = lengths.length_histogram_positive(df), lengths.length_histogram_negative(df)
    assert [tuple(r) for r in lengths.join_length_histograms(pos, neg).collect()] == [(2, 1, 2, 1)]
    union = sorted(tuple(-1 if v is None else v for v in r) for r in lengths.union_length_histograms(pos, neg).collect())
    assert union == [(2, -1, 1), (2, 1, -1), (3, 1, -1)]
    wide = {r.review_length: (r.negative_reviews, r.positive_reviews) for r in cohorts.length_histogram_by_game(df).collect()}
    assert wide == {2: (1, 1), 3: (0, 1)}


def test_statistics_small(spark):
    df = reviews_df(spark, [{"review": "x" * n} for n in (1, 2, 3, 4)])
    (r,) = lengths.length_stats_by_sentiment(df).collect()
    assert (r.review_count, r.mean_length, r.p25, r.p50, r.p75) == (4, 2.5, 1, 2, 3)
    assert math.isclose(r.stddev_length, 1.290994, rel_tol=1e-6)
    one = cohorts.describe_length(cohorts.study_cohort(reviews_df(spark, [{"review": "abc"}]), [10])).first()
    assert one.review_count == 1 and one.stddev_length is None


def test_latest_versions(spark):
    df = reviews_df(
        spark,
        [
            {"recommendationid": 1, "timestamp_updated": 5, "voted_up": 0},
            {"recommendationid": 1, "timestamp_updated": 9, "voted_up": 1},
            {"recommendationid": 1, "timestamp_updated": 9, "voted_up": 1},
            {"recommendationid": 2, "timestamp_updated": 1, "voted_up": 0},
        ],
        base=True,
    )
    got = sorted((r.recommendationid, r.timestamp_updated, r.voted_up) for r in versions.latest_review_versions(df).collect())
    assert got == [(1, 9, 1), (2, 1, 0)]


def test_combined_report_matches_parts(spark, scratch):
    rows = [{"appid": a, "review": "x" * (a % 7), "voted_up": a % 3, "author_playtime_at_review": a * 5} for a in range(1, 60)]
    df = reviews_df(spark, rows)
    out = reports.combined_report(df, f"{scratch}/out", k=5, min_reviews=1)
    got = {r.report: 0 for r in out.collect()}
    assert set(got) == {"positive", "negative", "playtime", "reviews"}
    hist = sorted((r.report, r.review_length, r.review_count) for r in out.filter("rank IS NULL").collect())
    expect = sorted(tuple(r) for r in lengths.length_report_counts(df).collect())
    assert hist == expect
    boards = sorted(tuple(r) for r in out.filter("rank IS NOT NULL").select("report", "rank", "appid", "game", "avg_playtime_hours", "review_count").collect())
    assert boards == sorted(tuple(r) for r in reports.playtime_report(df, k=5, min_reviews=1).collect())
    back = spark.read.csv(f"{scratch}/out/positive_reviews.csv").collect()
    assert sum(int(r[1]) for r in back) == df.filter("voted_up = 1").count()


def test_calendar_fields_ignore_the_session_time_zone(spark):
    from reviewscope.operators import trends
    from reviewscope.plans import upsert
    from reviewscope.streaming import jobs

    # 2020-01-05 23:30 UTC is a Sunday: its UTC day, ISO week and month are fixed.
    df = reviews_df(spark, [{"timestamp_created": 1578267000, "timestamp_updated": 1580515000}])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert str(jobs.daily_counts(df).first().day) == "2020-01-05"
            assert str(trends.weekly_sentiment_trend(df).first().week) == "2019-12-30"
            assert upsert.month_batches(df).first().batch == "2020-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
