"""Finds benchmark passages inside documents, also lightly edited ones.

A passage of m characters with at most e edits keeps at least ``m - q + 1 - q * e`` of its
q-grams, and their diagonals (place in the text less place in the passage) span at most e + 1
values. So shared q-grams are counted in overlapping diagonal bands, bands that reach the
bound are kept, and a banded alignment verifies each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reviewscope.llm.text import ragged, slices, texts_of

Q = 8
EDIT_RATE = 0.1
# Benchmark characters that are indexed at a time; each block is one pass over the documents.
BLOCK_CHARS = 4_000_000
FILTER_BITS = 21
# Lines of a passage from so many characters on, and windows of so many, tell it on their own.
LINE_CHARS, WINDOW_CHARS = 40, 100
MIX = np.uint64(0x9E3779B97F4A7C15)


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(code points of all texts, lower case and with any white space as a space; text offsets)."""
    low = pc.utf8_lower(texts)
    ends = np.cumsum(pc.utf8_length(low).to_numpy(zero_copy_only=False).astype(np.int64))
    a, b = (np.frombuffer(low.buffers()[1], np.int64)[[low.offset, low.offset + len(low)]]).tolist() if len(low) else (0, 0)
    data = memoryview(low.buffers()[2])[a:b] if b > a else b""
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return np.where(points <= 32, np.uint32(32), points), np.append(0, ends)


def _grams(points: np.ndarray) -> np.ndarray:
    """Each run of 8 characters in 64 bits, a byte per character (equal runs have equal values)."""
    if len(points) < Q:
        return np.zeros(0, np.uint64)
    x = (points + 31 * (points >> np.uint32(8))).astype(np.uint8)
    x = x[:-1].astype(np.uint16) | (x[1:].astype(np.uint16) << np.uint16(8))
    x = x[:-2].astype(np.uint32) | (x[2:].astype(np.uint32) << np.uint32(16))
    return x[:-4].astype(np.uint64) | (x[4:].astype(np.uint64) << np.uint64(32))


class PassageIndex:
    """The q-grams of a block of passages."""

    def __init__(self, passages: list[str], rate: float = EDIT_RATE):
        points, at = _codes(pa.array(passages, pa.large_string()))
        self.points = [points[a:b] for a, b in zip(at, at[1:])]
        size = np.diff(at)
        # The budget leaves a bound of at least one q-gram for every length from q on.
        self.edits = np.maximum(np.minimum((rate * size).astype(np.int64), (size - Q) // (Q + 1)), 0)
        self.least = size - Q + 1 - Q * self.edits
        parts = [_grams(p) for p in self.points]
        grams = np.concatenate([*parts, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        place = np.concatenate([*(np.arange(len(p)) for p in parts), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)

    def seen(self) -> np.ndarray:
        table = np.zeros(1 << FILTER_BITS, bool)
        table[(self.grams * MIX) >> np.uint64(64 - FILTER_BITS)] = True
        return table

    def matches(self, texts: pa.Array, seen: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, passage, edits, end): the closest occurrence of each passage in each text."""
        points, at = _codes(texts)
        grams = _grams(points)
        if not len(grams) or not len(self.grams):
            return []
        spot = np.flatnonzero(seen[(grams * MIX) >> np.uint64(64 - FILTER_BITS)])
        which = np.minimum(np.searchsorted(self.grams, grams[spot]), len(self.grams) - 1)
        real = self.grams[which] == grams[spot]
        spot, which = spot[real], which[real]
        entry = ragged(self.first[which], self.count[which])
        text = np.repeat(np.searchsorted(at, spot, side="right") - 1, self.count[which])
        spot = np.repeat(spot, self.count[which])
        item = self.item[entry]
        # Too few q-grams in the whole text are too few in any band. Pairs share hashed cells,
        # which can only keep more of them.
        cell = (text * len(self.points) + item) & ((1 << FILTER_BITS) - 1)
        enough = np.bincount(cell, minlength=1)[cell] >= self.least[item]
        text, spot, item, entry = text[enough], spot[enough], item[enough], entry[enough]
        step = self.edits[item] + 1
        place = np.tile(self.place[entry], 2)
        band = (spot - self.place[entry]) // step
        # A band is two steps wide and begins at every step: each q-gram counts in two.
        text, item = np.tile(text, 2), np.tile(item, 2)
        band = np.concatenate([band, band - 1])
        key = (text.astype(np.uint64) * MIX + item.astype(np.uint64)) * MIX + band.astype(np.uint64)
        # A passage's q-gram counts once in a band, however often the text repeats it there.
        _, once = np.unique(key * MIX + place.astype(np.uint64), return_index=True)
        _, first, count = np.unique(key[once], return_index=True, return_counts=True)
        first = once[first]
        first = first[count >= self.least[item[first]]]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, b in sorted(zip(text[first].tolist(), item[first].tolist(), band[first].tolist())):
            if best.get((t, i), (1, 0))[0] == 0:
                continue
            budget = int(self.edits[i])
            begin = b * (budget + 1)
            found = align(self.points[i], points[at[t] : at[t + 1]], begin - int(at[t]), 2 * (budget + 1), budget)
            if found and found < best.get((t, i), (budget + 1, 0)):
                best[t, i] = found
        return [(t, i, edits, end) for (t, i), (edits, end) in sorted(best.items())]


def align(passage: np.ndarray, text: np.ndarray, begin: int, width: int, budget: int) -> tuple[int, int] | None:
    """(edits, end) of the passage's closest occurrence on the diagonals of a band.

    The band covers ``width`` diagonals from ``begin`` on, and ``budget`` more on either side
    for the path to leave and return. None if the closest one takes more than ``budget`` edits.
    """
    begin, width = begin - budget, width + 2 * budget
    whole, sought = (x.astype("<u4").tobytes() for x in (text[max(0, begin) : max(0, begin + width + len(passage))], passage))
    # A verbatim copy needs no alignment.
    place = whole.find(sought)
    while place > 0 and place % 4:
        place = whole.find(sought, place + 1)
    if place >= 0:
        return 0, max(0, begin) + place // 4 + len(passage)
    far = np.int64(1 << 30)
    padded = np.full(width + len(passage), -1, np.int64)
    a, b = max(0, begin), min(len(text), begin + width + len(passage))
    padded[a - begin : max(a, b) - begin] = text[a : max(a, b)]
    steps = np.arange(width)
    start = begin + steps
    row = np.where((start >= 0) & (start <= len(text)), 0, far)
    for i, c in enumerate(passage.tolist()):
        swapped = row + (padded[i : i + width] != c)
        skipped = np.append(row[1:], far) + 1
        row = np.minimum(swapped, skipped)
        row = np.minimum(row, np.minimum.accumulate(row - steps) + steps)  # extra characters in the text
        if row.min() > budget:
            return None
    k = int(row.argmin())
    return int(row[k]), begin + k + len(passage)


def passage_parts(passage: str) -> list[str]:
    """The passage, its longer lines, and windows that overlap by half: what is left of it where lines are gone."""
    last = max(0, len(passage) - WINDOW_CHARS)
    windows = [passage[i : i + WINDOW_CHARS] for i in [*range(0, last, WINDOW_CHARS // 2), last]]
    return list(dict.fromkeys([passage, *(t for t in passage.split("\n") if len(t) >= LINE_CHARS), *windows]))


def _blocks(benchmark: DataFrame, item: str, text: str, parts: bool = False) -> Iterator[tuple[list, PassageIndex]]:
    """Benchmark passages, or all their parts, in blocks of bounded size; nulls hold none."""
    ids, passages, size = [], [], 0
    for row in benchmark.where(F.col(text).isNotNull()).select(item, text).toLocalIterator():
        for passage in passage_parts(row[1]) if parts else [row[1]]:
            ids.append(row[0])
            passages.append(passage)
            size += len(passage)
        if size >= BLOCK_CHARS:
            yield ids, PassageIndex(passages)
            ids, passages, size = [], [], 0
    if ids:
        yield ids, PassageIndex(passages)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(key, item, edits, match_end) for every passage that a document holds.

    Characters are compared without case, any white space as a space. Up to a tenth of a
    passage's characters may be inserted, deleted or replaced. ``match_end`` is the place in
    the text where the closest occurrence ends. Passages under 8 characters match nothing; null
    and empty texts hold nothing; repeated rows and passages each give their own rows.
    """
    kept = docs.select(key, F.col(text).alias("__text"))
    spark, kind = docs.sparkSession, benchmark.select(item).dtypes[0][1]
    schema = f"`{key}` {kept.dtypes[0][1]}, `{item}` {kind}, edits int, match_end long"
    out = spark.createDataFrame([], schema)
    for ids, index in _blocks(benchmark, item, item_text):
        shared = spark.sparkContext.broadcast((pa.array(ids, to_arrow_type(benchmark.schema[item].dataType)), index))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            seen = index.seen()
            for part in slices(batches, "__text"):
                found = index.matches(texts_of(part, "__text"), seen)
                t, i, edits, end = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(t, pa.int64())), names.take(pa.array(i, pa.int64())),
                     pa.array(edits, pa.int32()), pa.array(end, pa.int64())],
                    [key, item, "edits", "match_end"],
                )

        out = out.unionAll(kept.mapInArrow(run, schema))
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds none of the passages and none of their parts, in one pass per block."""
    for _, index in _blocks(benchmark, item, item_text, parts=True):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            seen = shared.value.seen()
            for part in slices(batches, text):
                held = np.ones(len(part), bool)
                held[[m[0] for m in shared.value.matches(texts_of(part, text), seen)]] = False
                yield part.filter(pa.array(held))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
