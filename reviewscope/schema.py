"""The 24-column review schema shared by every reader and job."""

from __future__ import annotations

from pyspark.sql import types as T

# The review export's columns, in file order, with their Spark types.
REVIEW_FIELDS: list[tuple[str, T.DataType]] = [
    ("recommendationid", T.LongType()),
    ("appid", T.IntegerType()),
    ("game", T.StringType()),
    ("author_steamid", T.LongType()),
    ("author_num_games_owned", T.IntegerType()),
    ("author_num_reviews", T.IntegerType()),
    ("author_playtime_forever", T.LongType()),
    ("author_playtime_last_two_weeks", T.IntegerType()),
    ("author_playtime_at_review", T.IntegerType()),
    ("author_last_played", T.IntegerType()),
    ("language", T.StringType()),
    ("review", T.StringType()),
    ("timestamp_created", T.LongType()),
    ("timestamp_updated", T.LongType()),
    ("voted_up", T.IntegerType()),
    ("votes_up", T.IntegerType()),
    ("votes_funny", T.IntegerType()),
    ("weighted_vote_score", T.FloatType()),
    ("comment_count", T.IntegerType()),
    ("steam_purchase", T.IntegerType()),
    ("received_for_free", T.IntegerType()),
    ("written_during_early_access", T.IntegerType()),
    ("hidden_in_steam_china", T.IntegerType()),
    ("steam_china_location", T.StringType()),
]

REVIEW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REVIEW_FIELDS])
REVIEW_COLUMNS: list[str] = [n for n, _ in REVIEW_FIELDS]
REVIEW_DDL = ", ".join(f"{n} {t.simpleString()}" for n, t in REVIEW_FIELDS)

HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("appid", T.IntegerType(), True),
        T.StructField("review_length", T.IntegerType(), True),
        T.StructField("negative_reviews", T.LongType(), True),
        T.StructField("positive_reviews", T.LongType(), True),
    ]
)


def review_columns(df):
    """Select the 24 review columns, in schema order, from a wider frame."""
    return df.select(*REVIEW_COLUMNS)
