"""The chance that a review recommends its game, learned from the texts of earlier reviews."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.versions import latest_versions
from reviewscope.session import materialize

NUM_FEATURES = 1 << 18
# How strongly weights are held down; the last leaves little but the positive share of all rows.
STRENGTHS = (0.001, 0.03, 10.0)
EDGE = 1e-6  # chances keep this distance from 0 and 1

# Words; in scripts that put no spaces between them, single characters and pairs.
UNSPACED = r"\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}"
TERMS = rf"""
SELECT *, array_distinct(concat(
  regexp_extract_all(lower(review), '[\\p{{L}}\\p{{M}}\\p{{N}}&&[^{UNSPACED}]]+|[{UNSPACED}]', 0),
  regexp_extract_all(lower(review), '(?=([{UNSPACED}]{{2}})).', 1))) AS terms
FROM __THIS__
"""


def rated_texts(reviews: DataFrame) -> DataFrame:
    """(recommendationid, timestamp_created, voted_up, review) of each review's latest version, if it has a text and flag 0 or 1."""
    columns = ["recommendationid", "timestamp_updated", "timestamp_created", "voted_up", "review"]
    return latest_versions(reviews.select(*columns)).where("voted_up in (0, 1) and review is not null").drop("timestamp_updated")


def _with_chance(scored: DataFrame) -> DataFrame:
    return scored.withColumn("chance", F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), vector_to_array("probability")[1])))


def fit_recommendation(texts: DataFrame, strengths: tuple[float, ...] = STRENGTHS) -> PipelineModel:
    """Fit a logistic model of the flag on every row of ``texts`` (voted_up, review); raises ValueError without rows.

    How strongly weights are held down is chosen on a fifth of the rows, dealt by text so that pasted
    reviews fall on one side. The final fit takes all rows.
    """
    stages = [SQLTransformer(statement=TERMS), HashingTF(numFeatures=NUM_FEATURES, binary=True, inputCol="terms", outputCol="features")]
    aside = F.pmod(F.xxhash64("review"), F.lit(5)) == 0
    rows = PipelineModel(stages).transform(texts.select("review", F.col("voted_up").cast("double").alias("label")))
    rows = materialize(rows.select("features", "label", aside.alias("aside")))
    if rows.isEmpty():
        raise ValueError("no rows to learn from")

    def fit(strength: float, part: DataFrame):
        return LogisticRegression(regParam=strength, standardization=False, maxIter=30).fit(part)

    def loss(strength: float) -> float:
        scored = _with_chance(fit(strength, rows.where("not aside")).transform(rows.where("aside")))
        return scored.agg(F.avg(-F.log(F.when(F.col("label") == 1, F.col("chance")).otherwise(1 - F.col("chance"))))).first()[0]

    both = rows.agg(F.count_if("aside"), F.count_if(~F.col("aside"))).first()
    best = min(strengths, key=loss) if all(both) else strengths[-1]
    return PipelineModel([*stages, fit(best, rows)])


def score_recommendation(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """(recommendationid, voted_up, probability): the chance that the text recommends its game."""
    return _with_chance(model.transform(texts)).select("recommendationid", "voted_up", F.col("chance").alias("probability"))


def predict_recommendation(reviews: DataFrame, since: int, path: str) -> DataFrame:
    """Learn from reviews created before ``since``, save the model in ``path``, and score the others with it.

    Without reviews to learn from, every chance is one half.
    """
    texts = rated_texts(reviews)
    newer = texts.where(F.col("timestamp_created") >= since)
    try:
        fit_recommendation(texts.where(F.col("timestamp_created") < since)).write().save(path)
    except ValueError:
        return newer.select("recommendationid", "voted_up", F.lit(0.5).alias("probability"))
    return score_recommendation(newer, PipelineModel.load(path))
