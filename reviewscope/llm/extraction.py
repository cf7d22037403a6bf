"""Extracts the main text of web pages with boosted trees over the elements of each page.

The trees give every block element the chance of belonging to the article. A page is then read
as a whole: the article begins at some elements, and within it some parts are cut out. Of all
such choices the likeliest one is taken, so nothing below a cut part is kept and nothing
outside the article is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.dom import FEATURES, Page, features
from reviewscope.llm.sample_pages import sample_page
from reviewscope.llm.text import slices
from reviewscope.session import materialize

PAGES = 1_500  # made-up pages to learn from
DEPTH = 5
TEXT = FEATURES.index("text")
BEGIN, CUT = 2.0, 1.0  # what beginning an article and cutting a part out of it cost, in log chances


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays: a row sinks from node to node until it stays at a leaf."""

    roots: list[int]
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray  # next node for values up to the threshold, and for larger ones
    value: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                at = self.below[at, (rows[every, self.feature[at]] > self.threshold[at]).astype(int)]
            total += self.value[at]
        return 1 / (1 + np.exp(-2 * total))


def _arrays(model: GBTClassificationModel) -> Trees:
    nodes: list[tuple[int, float, int, int, float]] = []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append((0, np.inf, at, at, weight * node.prediction()))
        if node.subtreeDepth():
            split = node.split()
            left, right = add(node.leftChild(), weight), add(node.rightChild(), weight)
            nodes[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return at

    roots = [add(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]
    feature, threshold, left, right, value = map(np.array, zip(*nodes))
    return Trees(roots, feature, threshold, np.column_stack([left, right]), value)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for seed in batch.column(0).to_pylist():
            page = Page(sample_page(seed))
            rows, marks = features(page), [0]
            for parent, mark in zip(page.parents[1:], page.marks[1:]):
                marks.append(marks[parent] if mark is None else int(mark))
            told = rows[:, TEXT] > 0  # elements with text
            yield pa.RecordBatch.from_arrays([pa.array(list(rows[told])), pa.array(np.array(marks, float)[told])], ["values", "label"])


def fit_extractor(spark: SparkSession, pages: int = PAGES) -> Trees:
    """Fit the trees on that many made-up pages; the result is the same each time."""
    sample = spark.range(0, pages, 1, 8).mapInArrow(_labelled, "values array<double>, label double")
    sample = materialize(sample.select(array_to_vector("values").alias("features"), "label"))
    return _arrays(GBTClassifier(maxIter=12, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(sample))


def decode(parents: list[int], chances: np.ndarray, told: np.ndarray) -> list[bool]:
    """Which elements belong to the article, by the likeliest choice that holds together.

    An element is outside the article, in it, or in a part cut out of it. Below an element in
    the article others may be cut; below a cut one all are.
    """
    sure = np.clip(chances, 0.002, 0.998)
    yes, no = (np.log(sure) * told).tolist(), (np.log(1 - sure) * told).tolist()
    outside, inside, cut = no[:], yes[:], no[:]
    for i in range(len(parents) - 1, 0, -1):
        p = parents[i]
        outside[p] += max(outside[i], inside[i] - BEGIN)
        inside[p] += max(inside[i], cut[i] - CUT)
        cut[p] += cut[i]
    kept = [inside[0] - BEGIN > outside[0]]
    state = ["in" if kept[0] else "out"]
    for i in range(1, len(parents)):
        above = state[parents[i]]
        if above == "out":
            state.append("in" if inside[i] - BEGIN > outside[i] else "out")
        else:
            state.append("in" if above == "in" and inside[i] >= cut[i] - CUT else "cut")
    return [s == "in" for s in state]


def _main_texts(pages: list[Page], trees: Trees) -> list[str]:
    rows = [features(p) for p in pages]
    chances = np.split(trees.chances(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    found = []
    for page, values, chance in zip(pages, rows, chances):
        kept = decode(page.parents, chance, values[:, TEXT] > 0)
        found.append("\n\n".join(text for node, text in page.texts if kept[node]))
    return found


def extract_text(pages: DataFrame, trees: Trees, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every page and its main ``text``, blocks in page order with an empty line between.

    Null and empty pages, and pages without an article, have an empty text. Repeated rows stay.
    """
    kept = pages.select(*keep, F.col(html).alias("__html"))
    schema = ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes[:-1]), "text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "__html", 1 << 20):
            texts = _main_texts([Page(h or "") for h in part.column("__html").to_pylist()], trees)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, "text"])

    return kept.mapInArrow(run, schema)
