"""Build small review tables for tests from partial rows."""

from reviewscope.schema import REVIEW_COLUMNS, REVIEW_SCHEMA

_BASE = {
    "recommendationid": 1,
    "appid": 10,
    "game": "Game",
    "author_steamid": 76561197960265728,
    "author_playtime_forever": 100,
    "author_playtime_last_two_weeks": 0,
    "author_playtime_at_review": 60,
    "language": "english",
    "review": "good",
    "timestamp_created": 1500000000,
    "timestamp_updated": 1500000000,
    "voted_up": 1,
}


def reviews_df(spark, rows, base=True):
    """A review table; each row is a dict of the columns it sets (others default or NULL)."""
    out = []
    for i, r in enumerate(rows):
        full = dict(_BASE, recommendationid=i + 1) if base else {}
        full.update(r)
        out.append(tuple(full.get(c) for c in REVIEW_COLUMNS))
    return spark.createDataFrame(out, REVIEW_SCHEMA)
