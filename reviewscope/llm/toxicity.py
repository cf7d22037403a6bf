"""Scores texts for toxicity with boosted trees over a few dense features.

The features: how densely and how close together words of an abuse lexicon stand, how often
near a second-person pronoun, and the rates of capitals, punctuation and obfuscated words. The
lexicon is a short list of insults plus word beginnings that mark toxic texts in the labelled
sample. Isotonic regression turns the trees' output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.samples import labelled_sample
from reviewscope.llm.text import slices, split_words, texts_of
from reviewscope.session import materialize

SAMPLE_ROWS = 20_000
LEXICON_SIZE = 5_000
INSULTS = "idiot moron loser scum stupid pathetic worthless disgusting trash clown".split()
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti tus usted ustedes "
    "ты тебя тебе твой вы вас вам"
).split()
STEMS = (4, 5, 6)  # lengths of word beginnings
FEATURES = ["lexicon", "lexicon_hits", "lexicon_kinds", "insults", "second_person", "near_second_person", "capitals", "punctuation", "obfuscated"]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: list[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def mine_lexicon(sample: DataFrame) -> list[str]:
    """Word beginnings found in at least three toxic texts of the sample and in few others."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.flatten(F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in STEMS])))
    seen = sample.select("label", F.explode(F.array_distinct(stems)).alias("stem")).where(F.length("stem") >= STEMS[0])
    toxic, all_ = F.sum("label"), F.count("*")
    found = seen.groupBy("stem").agg(toxic.alias("toxic"), all_.alias("n")).where("toxic >= 3 and toxic >= 0.8 * n")
    return [r.stem for r in found.orderBy(F.desc("toxic"), "stem").limit(LEXICON_SIZE).collect()]


def _measure(texts: pa.Array, lexicon: pa.Array) -> dict[str, np.ndarray]:
    n = len(texts)
    rows, codes, words = split_words(texts)
    bare = pc.utf8_lower(pc.replace_substring_regex(words, r"^[^\pL]+|[^\pL]+$", ""))
    flag = lambda a: a.to_numpy(zero_copy_only=False)
    listed = np.zeros(len(words), bool)
    for size in STEMS:
        listed |= flag(pc.is_in(pc.utf8_slice_codeunits(bare, 0, size), lexicon))
    insult = flag(pc.is_in(bare, pa.array(INSULTS, bare.type)))
    second = flag(pc.is_in(bare, pa.array(SECOND_PERSON, bare.type)))[codes]
    odd = flag(pc.match_substring_regex(words, r"\pL[0-9@$*#!|]+\pL"))
    upper = flag(pc.count_substring_regex(words, r"\p{Lu}"))[codes]
    marks = flag(pc.count_substring_regex(words, r"[!?.,;:]"))[codes]
    hit = (listed | insult)[codes]
    near = np.zeros(len(codes), bool)
    for step in (1, 2, 3):  # within three words on either side, in the same text
        same = rows[step:] == rows[:-step]
        near[step:] |= hit[step:] & second[:-step] & same
        near[:-step] |= hit[:-step] & second[step:] & same
    count = lambda mask: np.bincount(rows[mask], minlength=n).astype(float)
    total = np.maximum(np.bincount(rows, minlength=n), 1)
    letters = np.maximum(np.bincount(rows, weights=flag(pc.utf8_length(words))[codes], minlength=n), 1)
    kinds = np.unique(rows[hit] * (len(words) + 1) + codes[hit]) // (len(words) + 1)
    hits = count(hit)
    values = [
        hits / total, hits, np.bincount(kinds, minlength=n).astype(float), count(insult[codes]), count(second) / total, count(near),
        np.bincount(rows, weights=upper, minlength=n) / letters, np.bincount(rows, weights=marks, minlength=n) / letters, count(odd[codes]) / total,
    ]
    return dict(zip(FEATURES, values))


def toxicity_features(docs: DataFrame, lexicon: list[str], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and FEATURES of every whole text; all 0 for texts without words."""
    kept = docs.select(*keep, F.col(text).alias("__text"))
    schema = ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes[:-1]), *(f"{f} double" for f in FEATURES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(lexicon, pa.large_string())
        for part in slices(batches, "__text"):
            found = _measure(texts_of(part, "__text"), known)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *map(pa.array, found.values())], [*keep, *found])

    return kept.mapInArrow(run, schema)


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)


def _chance(scored: DataFrame) -> DataFrame:
    return scored.withColumn("chance", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS, key: str = "doc_id", text: str = "text") -> ToxicityModel | None:
    """Fit on at most ``rows`` labelled documents: folds 2 to 4 for the trees, 1 for calibration.

    None if either has no rows, as when a table is empty. Repeated documents count each time.
    """
    sample = materialize(labelled_sample(docs, labels, label, rows, key, text))
    if sample.where("fold > 1").isEmpty() or sample.where("fold = 1").isEmpty():
        return None
    lexicon = mine_lexicon(sample.where("fold > 1"))
    features = materialize(_assembled(toxicity_features(sample, lexicon, keep=("label", "fold"))))
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(features.where("fold > 1"))
    chances = _chance(trees.transform(features.where("fold = 1"))).select("chance", "label")
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="chance", labelCol="label").fit(chances))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row; score is the chance of label 1, also for empty and null texts.

    A twentieth of the score is the trees' own, so that texts on one calibration step keep
    their order. Without a model every score is 0. Repeated rows stay, each with the same score.
    """
    if model is None:
        return docs.select(key, F.lit(0.0).alias("score"))
    scored = _chance(model.trees.transform(_assembled(toxicity_features(docs, model.lexicon, text, (key,)))))
    level = model.calibration.transform(scored.select(key, "chance"))
    return level.select(key, (0.95 * F.col("prediction") + 0.05 * F.col("chance")).alias("score"))
