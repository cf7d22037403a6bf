"""Full-text search over reviews: a word index that is written once, and ranked answers from it."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.operators.versions import latest_versions
from reviewscope.session import materialize

WORD = r"\p{L}+"


def words(text: str | Column) -> Column:
    """The words of a text in order: longest runs of letters, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD), F.lit(0))


def write_index(reviews: DataFrame, folder: str) -> None:
    """Index the latest version of every review that holds a word, in the new folder ``folder``.

    A posting says how often a word occurs in a review and how many words that has. Each file
    holds the postings of some of the reviews, sorted by word, so a search reads only the few
    pages of a file that have its words, and a word of most reviews makes no large task.
    """
    latest = latest_versions(reviews.select("recommendationid", "timestamp_updated", "review"))
    sorted_words = materialize(latest.select("recommendationid", F.sort_array(words("review")).alias("w")))
    texts = sorted_words.select("recommendationid", "w", F.size("w").alias("length")).where("length > 0")
    # Equal words are neighbours in ``w``; ``ends`` has the place after the last of each.
    ends = F.filter(F.transform("w", lambda _, i: i + 1), lambda end: ~F.get("w", end).eqNullSafe(F.get("w", end - 1)))
    times = lambda end, i: end - F.coalesce(F.get("ends", i - 1), F.lit(0))
    counted = F.transform("ends", lambda end, i: F.struct(F.get("w", end - 1).alias("word"), times(end, i).alias("times")))
    postings = texts.withColumn("ends", ends).select("recommendationid", "length", F.inline(counted))
    postings.sortWithinPartitions("word").write.parquet(f"{folder}/postings")
    texts.agg(F.count("*").alias("reviews"), F.avg("length").alias("mean_length")).write.parquet(f"{folder}/totals")


def search(spark: SparkSession, folder: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """(search, rank, recommendationid, score): the ``k`` best reviews for each search, ties by id.

    Rare words weigh more (BM25 with k1 = 1.2 and b = 0.75). Words are matched whole, each counts once
    in a search, and a search without known words has no rows.

    More different words in one call than ``spark.sql.parquet.pushdown.inFilterThreshold`` (10) read the
    index from the first of them to the last in the alphabet.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = materialize(asked.select("search", F.explode(F.array_distinct(words("search"))).alias("word")))
    sought = [r[0] for r in asked.select("word").distinct().collect()]  # the few words of the searches
    stored = spark.read.schema("recommendationid long, length int, word string, times int").parquet(f"{folder}/postings")
    hits = stored.where(F.col("word").isin(sought))
    found = hits.groupBy("word").agg(F.count("*").alias("n"))
    n, f, length = F.col("n"), F.col("times"), F.col("length")
    weight = F.log(1 + (F.col("reviews") - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / F.col("mean_length"))
    totals = spark.read.parquet(f"{folder}/totals")  # one row
    scored = hits.join(F.broadcast(found), "word").join(F.broadcast(totals)).select("word", "recommendationid", weight.alias("weight"))
    scores = scored.join(F.broadcast(asked), "word").groupBy("search", "recommendationid").agg(F.array_sort(F.collect_list("weight")).alias("w"))
    # A search's few weights are added in rising order, so that ties are exact.
    total = F.round(F.aggregate("w", F.lit(0.0), lambda a, b: a + b).cast("decimal(28,15)"), 9).cast("double")
    best = Window.partitionBy("search").orderBy(F.desc("score"), "recommendationid")
    ranked = scores.select("search", "recommendationid", total.alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("search", "rank", "recommendationid", "score")


SEARCH_REVIEWS_SQL = r"""
WITH l AS (SELECT DISTINCT recommendationid, regexp_extract_all(translate(review, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\p{L}+') AS w
  FROM reviews r WHERE timestamp_updated = (SELECT max(timestamp_updated) FROM reviews x WHERE x.recommendationid = r.recommendationid)),
t AS (SELECT *, len(w) AS length FROM l WHERE len(w) > 0),
c AS (SELECT count(*) AS reviews, avg(length) AS mean_length FROM t),
p AS (SELECT recommendationid, length, word, count(*) AS f FROM (SELECT recommendationid, length, unnest(w) AS word FROM t) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM p GROUP BY word),
s(search, word) AS (VALUES ('crash refund', 'crash'), ('crash refund', 'refund'), ('cozy story music', 'cozy'), ('cozy story music', 'story'),
  ('cozy story music', 'music'), ('Ping region', 'ping'), ('Ping region', 'region')),
r AS (SELECT search, recommendationid,
    round(sum(ln(1 + (reviews - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 9) AS score
  FROM s JOIN p USING (word) JOIN n USING (word), c GROUP BY ALL)
SELECT search, row_number() OVER w AS rank, recommendationid, score FROM r
WINDOW w AS (PARTITION BY search ORDER BY score DESC, recommendationid) QUALIFY rank <= 10
"""
