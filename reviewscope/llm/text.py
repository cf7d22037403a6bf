"""Vectorised helpers over Arrow string columns, shared by the text operators.

All of them work on a slice of a partition at a time, so a task's memory is bounded by the
slice size (or by the longest single text) and never by the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20


@lru_cache(maxsize=1)
def vocabulary_of[T](make: Callable[[str], T], path: str) -> T:
    """``make(path)``, kept by the worker until it needs another one.

    Vocabularies remember the words they have seen, and a worker serves many steps: it holds one at a time.
    """
    return make(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts add up to about ``limit`` bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // limit
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # a worker that waits for its next task needs little


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The text column without nulls (a null reads as empty), offsets starting at zero."""
    return pa.concat_arrays([pc.fill_null(batch.column(column), "").cast(pa.large_string())])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(row of each word, code of each word, distinct words) of runs between ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(texts)), lengths)
    blank = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) == 0
    if blank.any():
        keep = ~blank[codes]
        rows, codes = rows[keep], codes[keep]
    return rows, codes, coded.dictionary


def split_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(row of each line, the lines) where lines end at line feeds only."""
    lists = pc.split_pattern(texts, "\n")
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(len(texts)), lengths), lists.flatten()


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... for each (start, length), one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def offsets_of(rows: np.ndarray, n: int) -> np.ndarray:
    """Offsets into sorted ``rows`` at which each of n rows begins, and the end."""
    return np.searchsorted(rows, np.arange(n + 1))
