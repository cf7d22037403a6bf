"""Games that the same authors recommend, and what that suggests to each author."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.session import materialize

GAMES_PER_PART = 500  # games of an author that one task pairs with all others of that author


def fans(reviews: DataFrame) -> DataFrame:
    """(author_steamid, appid) once for each game that an author recommends on any row."""
    liked = reviews.where("voted_up = 1 and appid is not null and author_steamid is not null")
    return liked.select("author_steamid", "appid").distinct()


def shared_fans(fans: DataFrame) -> DataFrame:
    """(a, b, shared_fans) for every two games a < b with a common fan.

    The games of an author with very many are dealt over several tasks, each of which pairs its
    part with all of them. Pairs are counted where they arise, so only counts are shuffled.
    """
    parts = fans.groupBy("author_steamid").agg(F.ceil(F.count("*") / GAMES_PER_PART).cast("int").alias("parts"), F.count("*").alias("games"))
    split = fans.join(parts.where("games > 1"), "author_steamid")
    one = split.select("author_steamid", F.pmod(F.hash("appid"), "parts").alias("part"), F.col("appid").alias("a"))
    all_ = split.select("author_steamid", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.col("appid").alias("b"))
    return one.join(all_, ["author_steamid", "part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared_fans"))


def most_similar(fans: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """The ``k`` games most similar to each, by shared fans over those of either game; ties by appid."""
    sizes = fans.groupBy("appid").agg(F.count("*").alias("n"))
    pairs = shared_fans(fans).where(F.col("shared_fans") >= min_shared)
    known = pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    pair = lambda one, other: F.struct(F.col(one).alias("appid"), F.col(other).alias("similar_appid"))
    similarity = F.col("shared_fans") / (F.col("n_a") + F.col("n_b") - F.col("shared_fans"))
    both = known.select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("p"), "shared_fans", similarity.alias("similarity"))
    best = Window.partitionBy("p.appid").orderBy(F.desc("similarity"), "p.similar_appid")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("p.appid", "rank", "p.similar_appid", "shared_fans", "similarity")


def similar_games(reviews: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For every game, the ``k`` games most often recommended by the same authors."""
    return most_similar(materialize(fans(reviews)), k, min_shared)


def suggest_games(reviews: DataFrame, k: int = 5, offers: int = 10, min_shared: int = 2) -> DataFrame:
    """For every author, the ``k`` unreviewed games most like the games they recommend.

    Each recommended game offers the ``offers`` games most similar to it; a game's score is the sum
    of its similarities to the games that offer it, rounded to nine decimals.
    """
    liked = materialize(fans(reviews))
    offered = materialize(most_similar(liked, offers, min_shared)).select("appid", F.col("similar_appid").alias("offer"), F.col("similarity").cast("decimal(38,18)").alias("s"))
    proposed = liked.join(offered, "appid").select("author_steamid", "offer", "s")
    known = reviews.select("author_steamid", F.col("appid").alias("offer")).where("author_steamid is not null and offer is not null").distinct()
    # A reviewed game comes along without a similarity, which rules it out. So an author's rows meet once, to be added up and ranked.
    # The set number of parts keeps Spark from merging them: these rows compress well, but take much memory to add up.
    parts = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = proposed.union(known.withColumn("s", F.lit(None))).repartition(parts, "author_steamid").groupBy("author_steamid", "offer")
    scores = candidates.agg(F.round(F.sum("s"), 9).cast("double").alias("score"), F.every(F.col("s").isNotNull()).alias("new")).where("new")
    best = Window.partitionBy("author_steamid").orderBy(F.desc("score"), "offer")
    ranked = scores.withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("author_steamid", "rank", F.col("offer").alias("appid"), "score")


SIMILAR_GAMES_SQL = """
WITH f AS (SELECT DISTINCT author_steamid AS u, appid FROM reviews WHERE voted_up = 1 AND appid IS NOT NULL AND author_steamid IS NOT NULL),
n AS (SELECT appid, count(*) AS n FROM f GROUP BY appid),
s AS (SELECT a.appid, b.appid AS similar_appid, count(*) AS shared_fans FROM f a JOIN f b ON a.u = b.u AND a.appid <> b.appid GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT s.appid, similar_appid, shared_fans, shared_fans / (n.n + m.n - shared_fans) AS similarity
  FROM s JOIN n ON n.appid = s.appid JOIN n m ON m.appid = similar_appid)
SELECT appid, row_number() OVER w AS rank, similar_appid, shared_fans, similarity FROM r
WINDOW w AS (PARTITION BY appid ORDER BY similarity DESC, similar_appid) QUALIFY rank <= 10
"""

SUGGEST_GAMES_SQL = f"""
WITH o AS ({SIMILAR_GAMES_SQL}),
f AS (SELECT DISTINCT author_steamid, appid FROM reviews WHERE voted_up = 1 AND appid IS NOT NULL AND author_steamid IS NOT NULL),
c AS (SELECT author_steamid, similar_appid AS appid, round(sum(similarity::DECIMAL(38,18)), 9)::DOUBLE AS score FROM f JOIN o USING (appid) GROUP BY ALL)
SELECT author_steamid, row_number() OVER w AS rank, appid, score FROM c ANTI JOIN reviews USING (author_steamid, appid)
WINDOW w AS (PARTITION BY author_steamid ORDER BY score DESC, appid) QUALIFY rank <= 5
"""
