"""Scores texts for quality with a factorisation machine.

Each text is a vector x of hashed word frequencies, structure statistics and its length. The
machine adds to a linear score a weight <v_i, v_j> for every pair of features. The sum over
all pairs is half of ``(sum of v_i x_i)^2 - sum of (v_i x_i)^2`` per factor, so a text takes
time in proportion to its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.fertility import repeated_window_words
from reviewscope.llm.samples import labelled_sample
from reviewscope.llm.text import hash_strings, slices, split_words, texts_of

SAMPLE_ROWS = 12_000
BUCKETS = 1024
FACTORS = 8
STATISTICS = 10


@dataclass(frozen=True)
class FactorisationMachine:
    mean: np.ndarray
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(margin((x - self.mean) / self.scale, self.bias, self.linear, self.factors), -30, 30)))


def margin(x: np.ndarray, bias: float, linear: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Linear part plus all pairwise interactions, by the sum-of-squares identity."""
    return bias + x @ linear + 0.5 * ((x @ factors) ** 2 - (x * x) @ (factors * factors)).sum(axis=1)


def text_vectors(texts: pa.Array) -> np.ndarray:
    """Rows of STATISTICS structure measures and BUCKETS word frequencies (square roots)."""
    n = len(texts)
    rows, codes, words = split_words(texts)
    flag = lambda a: a.to_numpy(zero_copy_only=False).astype(float)
    per = lambda values: np.bincount(rows, weights=values[codes], minlength=n)
    count = np.bincount(rows, minlength=n)
    total, letters = np.maximum(count, 1), np.maximum(per(flag(pc.utf8_length(words))), 1)
    bucket = (hash_strings(pc.utf8_lower(words)) % np.uint64(BUCKETS)).astype(np.int64)
    share = np.bincount(rows * BUCKETS + bucket[codes], minlength=n * BUCKETS).reshape(n, BUCKETS) / total[:, None]
    kinds = np.bincount(np.unique(rows * (len(words) + 1) + codes) // (len(words) + 1), minlength=n)
    lines = flag(pc.count_substring(texts, "\n")) + 1
    statistics = [
        np.log1p(count), letters / total, kinds / total, repeated_window_words(rows, codes, n) / total, np.log1p(count / lines),
        per(flag(pc.count_substring_regex(words, r"\p{Lu}"))) / letters, per(flag(pc.count_substring_regex(words, r"[0-9]"))) / letters,
        per(flag(pc.count_substring_regex(words, r"[#*$%&|<>{}\[\]=_~^\\]"))) / letters, per(flag(pc.count_substring_regex(words, r"[!?]"))) / letters,
        per(flag(pc.count_substring_regex(words, r"[.,;:]"))) / letters,
    ]
    return np.concatenate([np.stack(statistics, axis=1), np.sqrt(share)], axis=1).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Minimise the logistic loss by stochastic gradient steps with per-weight rates."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    scale[STATISTICS:] *= np.sqrt(BUCKETS) / 4  # all words together weigh about as much as the statistics
    x = (x - mean) / scale
    random = np.random.default_rng(seed)
    weights = [np.zeros(1), np.zeros(x.shape[1]), random.normal(0, 0.01, (x.shape[1], FACTORS))]
    first, second = [[np.zeros_like(w) for w in weights] for _ in range(2)]
    step = 0
    for _ in range(epochs if len(x) else 0):
        order = random.permutation(len(x))
        for k in range(0, len(x), batch):
            part, step = order[k : k + batch], step + 1
            a, (bias, linear, factors) = x[part], weights
            error = 1 / (1 + np.exp(-np.clip(margin(a, bias[0], linear, factors), -30, 30))) - y[part]
            error /= len(part)
            squares = (error @ (a * a))[:, None] * factors
            slopes = [np.array([error.sum()]), error @ a, a.T @ (error[:, None] * (a @ factors)) - squares]
            for w, s, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (s + decay * w - m)
                v += 0.01 * (s * s - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return FactorisationMachine(mean, scale, float(weights[0][0]), weights[1], weights[2])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS, key: str = "doc_id", text: str = "text") -> FactorisationMachine:
    """Fit on the vectors of at most ``rows`` labelled documents outside fold 0 (4 KB each)."""
    sample = labelled_sample(docs, labels, label, rows, key, text).select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            x = text_vectors(texts_of(part, "text"))
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array([r.tobytes() for r in x], pa.binary())], ["label", "x"])

    found = sample.mapInArrow(run, "label double, x binary").toArrow()
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float32).reshape(-1, STATISTICS + BUCKETS)
    y = found["label"].to_numpy()
    order = np.lexsort((x[:, 1], x[:, 0], y))  # whatever order the tasks ended in
    return fit_machine(x[order], y[order]) if len(y) else FactorisationMachine(np.zeros(1), np.ones(1), 0.0, np.zeros(STATISTICS + BUCKETS), np.zeros((STATISTICS + BUCKETS, FACTORS)))


def score_quality(docs: DataFrame, model: FactorisationMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row: the chance of label 1, also for empty and null texts."""
    kept = docs.select(key, F.col(text).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "__text"):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(text_vectors(texts_of(part, "__text"))).astype(float))], [key, "score"])

    return kept.mapInArrow(run, f"`{key}` {kept.dtypes[0][1]}, score double")
