"""What review texts tell: foreign scripts, copied texts, words that mark a verdict."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.versions import latest_versions
from reviewscope.session import materialize

LATIN_LANGUAGES = (
    "english spanish brazilian german turkish french polish latam portuguese czech italian dutch hungarian swedish "
    "finnish danish romanian norwegian vietnamese indonesian"
).split()
# The scripts each language is written in.
LANGUAGE_SCRIPTS = {
    **dict.fromkeys(LATIN_LANGUAGES, ("Latin",)),
    **dict.fromkeys(("russian", "ukrainian", "bulgarian"), ("Cyrillic",)),
    "schinese": ("Han",),
    "tchinese": ("Han", "Bopomofo"),
    "japanese": ("Han", "Hiragana", "Katakana"),
    "koreana": ("Hangul", "Han"),
    "greek": ("Greek",),
    "thai": ("Thai",),
}
MAIN_SCRIPTS = ("Latin", "Cyrillic", "Han", "Hangul")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def language_script_mismatch(reviews: DataFrame, run_reviews: DataFrame) -> DataFrame:
    """Reviews of which over half the letters are foreign to the declared language's scripts.

    Each review counts as its latest version or run. Letters shared by all scripts don't count.
    Languages without a known script, and reviews without text, give no row.
    """
    columns = ["recommendationid", "appid", "language", "review"]
    rows = latest_versions(reviews.select(*columns, "timestamp_updated")).select(F.lit("reviews").alias("source"), *columns).unionAll(
        latest_versions(run_reviews.select(*columns, "run_no"), version="run_no").select(F.lit("run_reviews").alias("source"), *columns)
    )
    named = _ascii_lower(F.trim("language"))
    letters = F.regexp_replace("review", r"[^\p{L}]|[\p{IsCommon}\p{IsInherited}]", "")
    within = lambda scripts: F.length(F.regexp_replace("letters", "[^" + "".join(rf"\p{{Is{s}}}" for s in scripts) + "]", "")).cast("long")
    own = None
    for scripts in dict.fromkeys(LANGUAGE_SCRIPTS.values()):
        case = named.isin([lang for lang, s in LANGUAGE_SCRIPTS.items() if s == scripts])
        own = F.when(case, within(scripts)) if own is None else own.when(case, within(scripts))
    counted = rows.withColumn("letters", letters).withColumn("letter_count", F.length("letters").cast("long"))
    foreign = counted.withColumn("foreign_letters", F.col("letter_count") - own).where("2 * foreign_letters > letter_count")
    counts = F.array(*[F.struct(within((s,)).alias("n"), F.lit(-k).alias("k"), F.lit(s).alias("script")) for k, s in enumerate(MAIN_SCRIPTS)])
    return foreign.withColumn("most", F.array_max(counts)).select(
        "source", "recommendationid", "appid", "language", F.when(F.col("most.n") > 0, F.col("most.script")).alias("main_script"),
        "letter_count", "foreign_letters",
    )


def copied_review_texts(reviews: DataFrame, run_reviews: DataFrame, min_length: int = 40, min_authors: int = 2) -> DataFrame:
    """Longer texts that several authors posted word for word, white space aside.

    Texts are counted by their digests, so only those that several authors share are shuffled.
    """
    columns = ["recommendationid", "appid", "author_steamid", "timestamp_created", "review"]
    rows = reviews.select(F.lit(0).alias("source"), *columns).unionAll(run_reviews.select(F.lit(1).alias("source"), *columns))
    text = F.trim(F.regexp_replace("review", r"[ \t\n\r]+", " "))
    posted = rows.where("author_steamid is not null").select("*", text.alias("text")).where(F.length("text") >= min_length)
    posted = posted.withColumn("digest", F.unhex(F.sha2("text", 256)))
    counts = posted.groupBy("digest").agg(
        F.count_distinct("author_steamid").alias("author_count"), F.count_distinct("appid").alias("game_count"),
        F.count_distinct("source", "recommendationid").alias("review_count"), F.min("timestamp_created").alias("first_created"),
    ).where(F.col("author_count") >= min_authors)
    return posted.select("digest", "text").join(counts, "digest").drop("digest").distinct()


def sentiment_words(reviews: DataFrame, language: str = "english", min_reviews: int = 20) -> DataFrame:
    """Words found in enough reviews, with how much likelier positive reviews hold them.

    Each latest review with a flag of 0 or 1 counts once for each different word.
    """
    latest = latest_versions(reviews.select("recommendationid", "timestamp_updated", "language", "voted_up", "review"))
    taken = latest.where((F.col("language") == language) & F.col("voted_up").isin(0, 1) & F.col("review").isNotNull())
    words = F.array_distinct(F.regexp_extract_all(_ascii_lower(F.col("review")), F.lit(r"\p{L}+"), F.lit(0)))
    positive, negative = F.count_if(F.col("voted_up") == 1), F.count_if(F.col("voted_up") == 0)
    # Every review also counts once for the null word, which so holds the totals.
    listed = taken.select("voted_up", F.explode(F.concat(words, F.array(F.lit(None).cast("string")))).alias("word"))
    counts = materialize(listed.groupBy("word").agg(positive.alias("positive_reviews"), negative.alias("negative_reviews")))
    total = counts.where("word is null").first()
    p_all, n_all = (total.positive_reviews, total.negative_reviews) if total else (0, 0)
    p, n = F.col("positive_reviews"), F.col("negative_reviews")
    odds = F.log((p + 0.5) / (p_all - p + 0.5)) - F.log((n + 0.5) / (n_all - n + 0.5))
    return counts.where(F.col("word").isNotNull() & (p + n >= min_reviews)).select("word", p, n, odds.alias("log_odds"))


def _latest_sql(table: str, version: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY recommendationid ORDER BY {version} DESC) = 1)"


_SCRIPT_CASES = " ".join(
    f"WHEN '{lang}' THEN length(regexp_replace(l, '[^{''.join(chr(92) + 'p{' + s + '}' for s in scripts)}]', '', 'g'))"
    for lang, scripts in LANGUAGE_SCRIPTS.items()
)

LANGUAGE_SCRIPT_MISMATCH_SQL = rf"""
WITH r AS (
  SELECT 'reviews' AS source, recommendationid, appid, language, review FROM {_latest_sql("reviews", "timestamp_updated")}
  UNION ALL
  SELECT 'run_reviews', recommendationid, appid, language, review FROM {_latest_sql("run_reviews", "run_no")}),
t AS (SELECT *, regexp_replace(review, '[^\p{{L}}]|[\p{{Common}}\p{{Inherited}}]', '', 'g') AS l FROM r),
c AS (SELECT *, length(l) AS letter_count, length(l) - CASE lower(trim(language)) {_SCRIPT_CASES} END AS foreign_letters,
  length(regexp_replace(l, '[^\p{{Latin}}]', '', 'g')) AS a, length(regexp_replace(l, '[^\p{{Cyrillic}}]', '', 'g')) AS b,
  length(regexp_replace(l, '[^\p{{Han}}]', '', 'g')) AS h, length(regexp_replace(l, '[^\p{{Hangul}}]', '', 'g')) AS k FROM t)
SELECT source, recommendationid, appid, language,
  CASE greatest(a, b, h, k) WHEN 0 THEN NULL WHEN a THEN 'Latin' WHEN b THEN 'Cyrillic' WHEN h THEN 'Han' ELSE 'Hangul' END AS main_script,
  letter_count, foreign_letters
FROM c WHERE 2 * foreign_letters > letter_count
"""

COPIED_REVIEW_TEXTS_SQL = r"""
WITH r AS (
  SELECT 0 AS source, recommendationid, appid, author_steamid, timestamp_created, review FROM reviews
  UNION ALL SELECT 1, recommendationid, appid, author_steamid, timestamp_created, review FROM run_reviews),
t AS (SELECT *, trim(regexp_replace(review, '[ \t\n\r]+', ' ', 'g')) AS text FROM r WHERE author_steamid IS NOT NULL)
SELECT text, count(DISTINCT author_steamid) AS author_count, count(DISTINCT appid) AS game_count,
  count(DISTINCT (source, recommendationid)) AS review_count, min(timestamp_created) AS first_created
FROM t WHERE length(text) >= 40 GROUP BY text HAVING count(DISTINCT author_steamid) >= 2
"""

SENTIMENT_WORDS_SQL = rf"""
WITH t AS (SELECT recommendationid, voted_up, review FROM {_latest_sql("reviews", "timestamp_updated")}
  WHERE language = 'english' AND voted_up IN (0, 1) AND review IS NOT NULL),
w AS (SELECT voted_up, unnest(list_distinct(regexp_extract_all(
  translate(review, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '\p{{L}}+'))) AS word FROM t),
c AS (SELECT word, count(*) FILTER (voted_up = 1) AS p, count(*) FILTER (voted_up = 0) AS n FROM w GROUP BY word HAVING count(*) >= 20),
s AS (SELECT count(*) FILTER (voted_up = 1) AS pp, count(*) FILTER (voted_up = 0) AS nn FROM t)
SELECT word, p AS positive_reviews, n AS negative_reviews,
  ln((p + 0.5) / (pp - p + 0.5)) - ln((n + 0.5) / (nn - n + 0.5)) AS log_odds FROM c, s
"""
