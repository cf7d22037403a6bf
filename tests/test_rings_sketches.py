"""Author groups against all pairs, author sketches over batches, and the export report, on rows made up here."""

import datetime
import random

import pytest
from reviewscope.plans import author_sketches, search
from reviewscope.plans.game_report import export_game_report
from reviewscope.schema import REVIEW_COLUMNS
from tests.rows import reviews_df

DAY = 86400


def test_author_sketches_merge_over_days_and_batches(spark, scratch):
    at = lambda day, month=1, year=2020: int(datetime.datetime(year, month, day, tzinfo=datetime.timezone.utc).timestamp())
    seen = [(1, at(1)), (1, at(1)), (1, at(20)), (2, at(31)), (3, at(1, 2)), (None, at(2, 2)), (1, at(31, 12)), (4, at(1, 1, 2021))]
    rows = [{"author_steamid": a, "timestamp_created": t, "recommendationid": i} for i, (a, t) in enumerate(seen)]
    for part in (rows[::2], rows[1::2]):
        author_sketches.add_reviews(reviews_df(spark, part), scratch)
    months = {str(r.month)[:7]: tuple(r)[2:] for r in author_sketches.monthly_authors(spark, scratch).collect()}
    assert months == {"2020-01": (4, 2, 2), "2020-02": (2, 1, 3), "2020-12": (1, 1, 3), "2021-01": (1, 1, 3)}
    between = author_sketches.authors_between(spark, scratch, "2020-01-20", "2020-02-01").collect()
    assert [tuple(r) for r in between] == [(10, 3, 3)]


def test_search_ranks_and_forgets_case(spark, scratch):
    texts = ["Slow server", "server, SERVER server!", "the server is slow slow", "cosy", None, "сервер медленный"]
    search.write_index(reviews_df(spark, [{"review": t} for t in texts]), scratch)
    found = search.search(spark, scratch, ["slow Server", "SERVER slow slow", "МЕДЛЕННЫЙ медленный", "nothing"]).collect()
    ranks = {}
    for row in sorted(found, key=lambda r: r.rank):
        ranks.setdefault(row.search, []).append((row.recommendationid, row.score))
    assert ranks["slow Server"] == ranks["SERVER slow slow"] and sorted(i for i, _ in ranks["slow Server"]) == [1, 2, 3]
    assert [i for i, _ in ranks["МЕДЛЕННЫЙ медленный"]] == [6] and "nothing" not in ranks  # only A to Z lose their case


def test_index_keeps_the_words_of_a_review_together(spark, scratch):
    """Reviews are counted where they lie, so no posting is shuffled."""
    texts = ["b a B, a\nb", "a", "Ab ab aB", "", " 12!", None, "é E e É"]
    rows = [{"recommendationid": i, "review": t} for i, t in enumerate(texts)]
    rows += [dict(rows[0]), {"recommendationid": 1, "review": "c a c", "timestamp_updated": 1600000000}]  # a repeat and a later version
    search.write_index(reviews_df(spark, rows), scratch)
    stored = spark.read.parquet(f"{scratch}/postings")
    got = sorted((r.recommendationid, r.word, r.times, r.length) for r in stored.collect())
    assert got == [(0, "a", 2, 5), (0, "b", 3, 5), (1, "a", 1, 3), (1, "c", 2, 3), (2, "ab", 3, 3), (6, "e", 2, 4), (6, "É", 1, 4), (6, "é", 1, 4)]
    assert stored.select("recommendationid", "_metadata.file_path").distinct().count() == 4
    assert tuple(spark.read.parquet(f"{scratch}/totals").first()) == (4, 3.75)


def test_export_report_counts_each_review_once(spark, scratch):
    def line(**values):
        given = dict.fromkeys(REVIEW_COLUMNS, "") | {"appid": 10, "voted_up": 1, "author_playtime_at_review": 60, "author_steamid": 5, "timestamp_updated": 9} | values
        return ",".join(f'"{v}"' if c in ("game", "language", "review", "steam_china_location") else str(v) for c, v in given.items())

    lines = [
        ",".join(REVIEW_COLUMNS), line(recommendationid=1, voted_up=0), line(recommendationid=1, voted_up=1), line(recommendationid=1, voted_up=0, timestamp_updated=""),
        line(recommendationid=2, author_steamid=6, voted_up=0, author_playtime_at_review=120, review="a\rb"), line(recommendationid=3, author_playtime_at_review=-1),
        line(recommendationid=""), line(recommendationid=4, appid=20, voted_up=-1), "cut,short",
    ]
    records = spark.createDataFrame([(i, "f.csv", i, t) for i, t in enumerate(lines, 1)], "line_id long, file_name string, line_no int, line string")
    titles = spark.createDataFrame([(10, "Ten")], "appid long, game string")
    for _ in range(2):  # the second run replaces the first one's output
        got = sorted(tuple(r) for r in export_game_report(records, titles, scratch).collect())
    assert got == [(10, "Ten", 2, 2, 0.5, 1.5), (20, None, 1, 1, None, 1.0)]
