"""Packs token ids into sequences of a fixed length, keeping the order of the documents.

The cuts between sequences are chosen by dynamic programming: a cut after a document is
free, one after a sentence costs a little, one elsewhere more, and every token of padding
costs one. Within a window, the cheapest earlier cut is the head of a monotone queue.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.text import slices, texts_of
from reviewscope.llm.token_ids import encoder

SENTENCE_COST, WORD_COST = 1, 6  # in tokens of padding
STRIDE = 24  # where no sentence ends for longer, a cut is allowed at every so many tokens


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Cuts that minimise padding plus costs, from 0 to the last place.

    ``places`` rise from 0, no two more than ``length`` apart. The cost of a cut sequence is
    the sum of ``length`` less each window's tokens, plus the costs of its places.
    """
    n = len(places)
    at, price = places.tolist(), costs.tolist()
    back = [0] * n
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost up to a place + the place, its index), cheapest first
    for j in range(1, n):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        value, i = queue[0]
        back[j] = i
        value += length + price[j]  # minus here for the padding, plus here for the key
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], n - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return [0, *reversed(cuts)]


class _Packer:
    """Packs the documents of one partition as they come; holds back the last, open window."""

    def __init__(self, length: int, ends_sentence: np.ndarray):
        self.length, self.ends_sentence = length, ends_sentence
        self.ids = np.zeros(0, np.uint32)
        # Of each document with tokens waiting: row, tokens packed before, all tokens, tokens waiting.
        self.docs = np.zeros((0, 4), np.int64)
        self.sequence = 0

    def _places(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cost = np.full(len(self.ids) + 1, -1, np.int16)
        cost[1:][self.ends_sentence[self.ids]] = SENTENCE_COST
        cost[0] = 0
        cost[ends] = 0
        found = np.flatnonzero(cost >= 0)
        gaps = np.diff(found)
        wide = np.flatnonzero(gaps > STRIDE)
        more = (gaps[wide] - 1) // STRIDE
        first = np.repeat(found[wide], more)
        nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        cost[first + nth * STRIDE] = WORD_COST
        places = np.flatnonzero(cost >= 0)
        return places, cost[places]

    def pack(self, ids: np.ndarray, docs: np.ndarray, last: bool) -> dict[str, np.ndarray]:
        """Pieces (row, start, length, crc, doc_tokens, sequence, offset) of all closed windows."""
        self.ids = np.concatenate([self.ids, ids])
        self.docs = np.concatenate([self.docs, docs])
        ends = np.cumsum(self.docs[:, 3])
        cuts = best_cuts(*self._places(ends), self.length) if len(self.ids) else [0]
        if not last and len(cuts) > 1:
            cuts.pop()
        done = cuts[-1]
        # Pieces end at the cuts and at the documents' ends.
        edges = np.union1d(cuts, ends[ends <= done])
        edges = np.union1d(edges, [0]).astype(np.int64)
        a, b = edges[:-1], edges[1:]
        doc = np.searchsorted(ends, a, side="right")
        window = np.searchsorted(cuts, a, side="right") - 1
        begins = ends - self.docs[:, 3]
        data = self.ids.astype("<u4").view(np.uint8)
        out = {
            "row": self.docs[doc, 0],
            "start": self.docs[doc, 1] + a - begins[doc],
            "length": b - a,
            "ids_crc32": np.array([zlib.crc32(data[4 * x : 4 * y]) for x, y in zip(a.tolist(), b.tolist())], np.int64),
            "doc_tokens": self.docs[doc, 2],
            "sequence_id": window + self.sequence,
            "offset": a - np.array(cuts, np.int64)[window],
        }
        self.sequence += len(cuts) - 1
        out["from"], out["ids"] = a, self.ids
        left = ends > done
        taken = np.maximum(done - begins[left], 0)
        self.docs = self.docs[left] + np.stack([0 * taken, taken, 0 * taken, -taken], axis=1)
        self.ids = self.ids[done:]
        return out


def pack_documents(
    docs: DataFrame, vocabulary: str, length: int = 1024, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    Documents are taken in the order in which the rows of each partition stand, so no text is
    shuffled; sort or range-partition first for another order. Each text gets its ids by the
    tokenizer file ``vocabulary`` (readable on every executor) and the end id 0. Null and empty
    texts have that id alone. ``ids`` holds the piece's ids, unless left out.
    """
    kept = docs.select(key, F.col(text).alias("__text"))
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = f"`{key}` {kept.dtypes[0][1]}, " + ", ".join(f"{c} long" for c in names) + (", ids array<int>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(vocabulary)
        stops = np.zeros(len(code.opens), bool)
        stops[[i for t, i in code.tokenizer.get_vocab().items() if t.rstrip("Ċ")[-1:] in (".", "!", "?", "。") or t[-1] == "Ċ"]] = True
        packer = _Packer(length, stops)
        # Partitions number their sequences in ranges of their own.
        base = TaskContext.get().partitionId() << 40
        keys: list[pa.Array] = []
        first = 0

        def close(ids: np.ndarray, docs: np.ndarray, last: bool) -> pa.RecordBatch:
            nonlocal keys, first
            out = packer.pack(ids, docs, last)
            known = pa.concat_arrays(keys)
            columns = [known.take(pa.array(out["row"] - first))]
            columns += [pa.array(out[c] + (base if c == "sequence_id" else 0)) for c in names]
            if with_ids:
                ends = np.append(out["from"], out["from"][-1:] + out["length"][-1:]).astype(np.int32)
                values = pa.array(out["ids"].view(np.int32))
                columns.append(pa.ListArray.from_arrays(pa.array(ends if len(ends) else np.zeros(1, np.int32)), values))
            waiting = packer.docs[0, 0] if len(packer.docs) else first + len(known)
            keys, first = [known.slice(waiting - first)], waiting
            return pa.RecordBatch.from_arrays(columns, [key, *names] + ["ids"] * with_ids)

        for part in slices(batches, "__text"):
            ids, sizes = code.encode(texts_of(part, "__text"))
            rows = first + sum(map(len, keys)) + np.arange(len(part))
            keys.append(part.column(0))
            yield close(ids, np.stack([rows, 0 * rows, sizes, sizes], axis=1), False)
        if keys:
            yield close(np.zeros(0, np.uint32), np.zeros((0, 4), np.int64), True)

    return kept.mapInArrow(run, schema)
