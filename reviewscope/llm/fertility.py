"""Quality rules on how well public vocabularies fit a text.

Clean prose in any language takes a steady number of characters per token. Mark-up
debris, shouting and broken encodings take clearly fewer, fall back to single bytes more
often, or spend their tokens on a handful of ids. Each measure has a rejection band per
language (or per any other column, such as a script).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.text import hash_strings, offsets_of, ragged, slices, split_lines, split_words, texts_of, vocabulary_of
from reviewscope.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# How many robust standard deviations below (chars, entropy) or above (fallback) the
# language's median a text may lie.
WIDTH = 4.0
# Narrowest bands, so that a language of near-identical texts doesn't reject small departures.
LEAST_SPREAD = {"chars_per_token": 0.02, "byte_share": 0.01, "token_entropy": 0.25}
# The length whose band is ``width`` spreads wide.
USUAL_WORDS = 250
MEMORY_WORDS = 1_000_000

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, byte_share double, token_entropy double"
)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


class PieceCounter:
    """Ids of single words under a sentencepiece vocabulary with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.start, self.count = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.used = 0

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, start of each word in them, ids of each word)."""
        if len(self.known) > MEMORY_WORDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            coded = self.model.encode(new, num_threads=1)
            count = np.fromiter(map(len, coded), np.int64, len(coded))
            flat = np.fromiter((i for c in coded for i in c), np.int32, int(count.sum()))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.flat = [np.concatenate([*self.flat, flat])]
            self.start = [np.concatenate([*self.start, np.cumsum(count) - count + self.used])]
            self.count = [np.concatenate([*self.count, count])]
            self.used += len(flat)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.flat[0], self.start[0][at], self.count[0][at]


def repeated_window_words(rows: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """Words of each text that stand in a three-word window found at least twice in it."""
    covered = np.zeros(len(codes), bool)
    if len(codes) > 2:
        inside = np.flatnonzero(rows[:-2] == rows[2:])
        code = codes.astype(np.uint64)
        key = rows[inside].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        for k in range(3):  # a 64-bit hash of (text, three words)
            key = (key + code[inside + k] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        first = inside[order[np.append(same, False) | np.append(False, same)]]
        for k in range(3):
            covered[first + k] = True
    return np.bincount(rows[covered], minlength=n)


def _repeated_lines(texts: pa.Array, n: int) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    rows, lines = split_lines(texts)
    coded = lines.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    keep = filled[codes] if len(codes) else np.zeros(0, bool)
    rows, codes = rows[keep], codes[keep]
    key = np.unique(rows * (len(coded.dictionary) + 1) + codes)
    return np.bincount(rows, minlength=n) - np.bincount(key // (len(coded.dictionary) + 1), minlength=n)


def _entropy(rows: np.ndarray, ids: np.ndarray, n: int, size: int) -> np.ndarray:
    """Bits per token of each text's own distribution of ids."""
    total = np.bincount(rows, minlength=n)
    key, count = np.unique(rows * size + ids, return_counts=True)
    own = np.bincount(key // size, weights=count * np.log2(count), minlength=n)
    some = np.maximum(total, 1)
    return np.where(total > 0, np.log2(some) - own / some, 0.0)


def _measure(texts: pa.Array, vocabulary: str) -> dict[str, np.ndarray]:
    n = len(texts)
    rows, codes, words = split_words(texts)
    chars = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    counter = vocabulary_of(PieceCounter, vocabulary)
    flat, start, count = counter.ids(words.to_pylist())
    tokens = count[codes]
    ids = flat[ragged(start[codes], tokens)].astype(np.int64)
    of = np.repeat(rows, tokens)
    n_tokens = np.bincount(of, minlength=n)
    word_chars = np.bincount(rows, weights=chars[codes], minlength=n).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[: n + 1]
    marks = np.searchsorted(np.flatnonzero(SYMBOLS[data[: ends[-1]]]), ends)
    some = np.maximum(n_tokens, 1)
    return {
        "n_words": np.diff(offsets_of(rows, n)),
        "word_chars": word_chars,
        "n_symbols": np.diff(marks),
        "n_dup_lines": _repeated_lines(texts, n),
        "n_repeat_words": repeated_window_words(rows, codes, n),
        "chars_per_token": word_chars / some,
        "byte_share": np.bincount(of[counter.is_byte[ids]], minlength=n) / some,
        "token_entropy": _entropy(of, ids, n, len(counter.is_byte)),
    }


def measure_fertility(docs: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row and its measures.

    ``vocabulary`` is the path of a sentencepiece model with byte fallback, readable on every
    executor. Null and empty texts have no words: all their measures are 0.
    """
    kept = docs.select(*keep, F.col(text).alias("__text"))
    schema = ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes[:-1]), MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "__text"):
            found = _measure(texts_of(part, "__text"), vocabulary)
            columns = [part.column(c) for c in keep] + [
                pa.array(v, pa.float64() if v.dtype.kind == "f" else pa.int64()) for v in found.values()
            ]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *found])

    return kept.mapInArrow(run, schema)


def rejection_bands(measured: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``: median and robust spread of each measure over all rows long enough.

    Spread is 1.4826 times the distance from the median to the nearer quartile's side that
    the band cuts, doubled to a standard deviation for bell-shaped measures.
    """
    aggs = []
    for m, least in LEAST_SPREAD.items():
        low, mid, high = (F.percentile_approx(m, q, 10_000) for q in (0.25, 0.5, 0.75))
        side = high - mid if m == "byte_share" else mid - low
        aggs += [mid.alias(f"{m}_mid"), F.greatest(1.4826 * side, F.lit(least)).alias(f"{m}_spread")]
    return measured.where(~F.col("base_failed")).groupBy(F.col(by).alias("__by")).agg(*aggs)


def fertility_rules(docs: DataFrame, vocabulary: str, by: str = "lang", key: str = "doc_id", text: str = "text", width: float = WIDTH) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    A text fails the base rules when it has under 50 words, or when more than half of its words
    stand in repeated three-word windows. Other texts are kept unless a measure lies outside
    the band of their group. A group is a value of ``by``, null included; bands come from all
    of its texts. Ties and repeated rows are judged alike; an empty table gives no rows.
    """
    measured = measure_fertility(docs, vocabulary, text, (key, by)).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    measured = materialize(measured)
    out = measured.join(rejection_bands(measured, by), F.col(by).eqNullSafe(F.col("__by")), "left")
    # The mean over fewer words scatters more, so bands narrow with length, down to half.
    room = width * F.greatest(F.lit(0.5), F.sqrt(USUAL_WORDS / F.greatest(F.col("n_words"), F.lit(1))))
    low = lambda m: F.col(m) < F.col(f"{m}_mid") - room * F.col(f"{m}_spread")
    outside = low("chars_per_token") | low("token_entropy") | (
        F.col("byte_share") > F.col("byte_share_mid") + room * F.col("byte_share_spread")
    )
    fields = re.findall(r"(\w+) (?:long|double)", MEASURES)
    return out.select(
        key, *fields[:5], "base_failed", (~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).alias("kept"), *fields[5:]
    )


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-fallback vocabulary in ``folder`` (default: the TOKENIZER_DIR folder)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
