"""Compresses token ids with an adaptive range coder whose model mixes three contexts.

Ids are cut into blocks that start with a fresh model and carry a checksum, so that any block
can be read alone. A block is dealt to lanes, each a stretch of it with a range coder of its own.
All lanes take one id per step, with array operations, and share one model that learns
from all of them after each step.

For every id the model mixes three predictions: the successor of the two ids before it
(order 2), that of the one before it (order 1), and the frequencies of the ids so far that
neither foretold (order 0). How far the first two are trusted follows from how often each was
right where it had the same record.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1 << 20
LANES = 16384  # at most, in a block
STEPS = 96  # ids of a lane, where the lanes suffice; fewer make a step's operations longer and so cheaper an id
GAIN = 8  # weight of an id seen, where one never seen has 1
MOST = 64  # weight of a prediction against order 0, at most; keeps ranges within 32 bits
SLOT_BITS = 18
FINDER_BITS = 16
MAGIC = b"TIDS3"
SHAPES = {MAGIC: (LANES, STEPS), b"TIDS2": (4096, 256)}  # files of the earlier format stay readable
ONE, WORD = np.uint64(1), np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)


class _Model:
    """Predictions for the next id of each lane, learnt from all ids coded so far."""

    def __init__(self, size: int):
        self.count = np.ones(size, np.int64)
        # An entry is four times the foretold id, plus its record: 0 to 3, up when right.
        self.entries = np.zeros(1 << SLOT_BITS, np.int32), np.zeros(size, np.int32)
        # By both records: how often order 2 was right, order 1 was, and neither was.
        self.right = np.ones((16, 3), np.int64)
        self.step, self.heard = 0, []
        self._sum()

    def _sum(self) -> None:
        self.ends = np.cumsum(self.count)
        total = self.ends[-1]
        share = np.clip(total * self.right[:, :2] // self.right[:, 2:], 1, MOST * total)
        self.first, self.second, self.total = share[:, 0].copy(), share.sum(axis=1), share.sum(axis=1) + total
        self.finder = None

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose order 0 ranges hold these places."""
        if self.finder is None:
            # The id at the start of each of equal stretches; most stretches lie within one id's range.
            self.shift = max(0, int(self.ends[-1]).bit_length() - FINDER_BITS)
            begins = (self.ends + ((1 << self.shift) - 1)) >> self.shift
            self.finder = np.cumsum(np.bincount(begins, minlength=begins[-1] + 2))
        stretch = at >> self.shift
        ids = self.finder.take(stretch, mode="wrap")
        split = (ids != self.finder.take(stretch + 1, mode="wrap")).nonzero()[0]
        ids[split] = np.searchsorted(self.ends, at.take(split), side="right")
        return ids

    def predict(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where order 1, order 0 and nothing begin in each lane's range."""
        pair = (before * 0x9E3779B1 + last * 0x85EBCA77) >> 12
        self.slots = pair & ((1 << SLOT_BITS) - 1), last
        self.found = [e.take(s, mode="wrap") for e, s in zip(self.entries, self.slots)]
        self.guess = [f >> 2 for f in self.found]
        self.case = ((self.found[0] & 3) * 4 + (self.found[1] & 3)).astype(np.int64)
        return tuple(x.take(self.case, mode="wrap") for x in (self.first, self.second, self.total))

    def compare(self, ids: np.ndarray) -> list[np.ndarray]:
        """For order 2 and order 1: 1 where it foretold the id, else 0."""
        self.fresh = ids.astype(np.int32) << 2
        self.hits = [((f ^ self.fresh) < 4).astype(np.int32) for f in self.found]
        return self.hits

    def place(self, ids: np.ndarray, which: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and width of each id in its lane's range."""
        by_last = which == 1
        start, width = first * by_last, first + (second - 2 * first) * by_last
        self.rest = (which == 2).nonzero()[0]
        self.new = ids.take(self.rest, mode="wrap")
        width[self.rest] = count = self.count.take(self.new, mode="wrap")
        start[self.rest] = second.take(self.rest, mode="wrap") + self.ends.take(self.new, mode="wrap") - count
        return start, width

    def learn(self, which: np.ndarray) -> None:
        """Learn from the ids last compared and placed."""
        self.right += np.bincount(self.case * 3 + which, minlength=48).reshape(16, 3)
        self.heard.append(self.new)
        for entries, slots, found, hit in zip(self.entries, self.slots, self.found, self.hits):
            # Sums instead of choices: random branches would cost more than all of them.
            learnt = np.minimum(found + 2 * hit - 1, found | 3)
            learnt += (self.fresh - learnt) * ((found & 3 | hit) == 0)
            entries[slots] = learnt
        self.step += 1
        if self.step <= 16 or self.step % 8 == 0:  # summing up all counts costs as much as many ids
            self.count += GAIN * np.bincount(np.concatenate(self.heard), minlength=len(self.count))
            self.heard = []
            self._sum()


class _Lanes:
    """The range coders of a block's lanes."""

    def __init__(self, n: int):
        self.low, self.span = np.zeros(n, np.uint64), np.full(n, 2**64 - 1, np.uint64)

    def narrow(self, part: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range to its symbol's; returns the lanes with a settled word, and the words."""
        k = len(part)
        self.low[:k] += start.view(np.uint64) * part
        self.span[:k] = size.view(np.uint64) * part
        full = (self.span[:k] <= LOW).nonzero()[0]
        a, b = self.low[full], self.span[full]
        # A range across a word boundary is cut at it, which settles the upper word.
        across = ((a ^ (a + b - ONE)) > LOW).nonzero()[0]
        b[across] = (~a[across] + ONE) & LOW
        self.low[full], self.span[full] = a << WORD, b << WORD
        return full, a >> WORD


def _shape(n: int, magic: bytes = MAGIC) -> tuple[int, int]:
    """(lanes, steps) of a block of n ids; only the last lane may be shorter."""
    most, least = SHAPES[magic]
    steps = max(least, -(-n // most))
    return -(-n // steps), min(steps, n)


def _encode(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(words of each lane, all words lane by lane)."""
    n, steps = _shape(len(ids))
    table = np.zeros(n * steps, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(n, steps).T)
    model, lanes, out = _Model(size), _Lanes(n), []
    before = last = np.zeros(n, np.int64)
    for t in range(steps):
        k = n - (t >= len(ids) - (n - 1) * steps)
        x = table[t, :k]
        first, second, total = model.predict(before[:k], last[:k])
        by_two, by_one = model.compare(x)
        which = (2 - by_one) * (1 - by_two)
        out.append(lanes.narrow(lanes.span[:k] // total.view(np.uint64), *model.place(x, which, first, second)))
        model.learn(which)
        before, last = last[:k], x
    # Every range spans a whole word, so the next word with zeros after it lies within.
    out.append((np.arange(n), (lanes.low + LOW) >> WORD))
    who, words = (np.concatenate(x) for x in zip(*out))
    order = np.argsort(who.astype(np.uint16), kind="stable")
    return np.bincount(who, minlength=n), words[order]


def _decode(n_ids: int, size: int, counts: np.ndarray, words: np.ndarray, magic: bytes) -> np.ndarray:
    n, steps = _shape(n_ids, magic)
    words = np.append(words, 0).astype(np.uint64)
    ends = np.cumsum(counts)
    place = ends - counts

    def read(who: np.ndarray) -> np.ndarray:
        """The next word of each lane; zeros follow its last one."""
        at = place[who]
        place[who] = at + 1
        return words.take(at, mode="clip") * (at < ends[who])

    table = np.zeros((steps, n), np.int64)
    model, lanes = _Model(size), _Lanes(n)
    code = (read(np.arange(n)) << WORD) | read(np.arange(n))
    before = last = np.zeros(n, np.int64)
    for t in range(steps):
        k = n - (t >= n_ids - (n - 1) * steps)
        first, second, total = model.predict(before[:k], last[:k])
        part = lanes.span[:k] // total.view(np.uint64)
        at = np.minimum(((code[:k] - lanes.low[:k]) // part).astype(np.int64), total - 1)
        which = (at >= first).astype(np.int64) + (at >= second)
        x = (model.guess[1] + (model.guess[0] - model.guess[1]) * (which == 0)).astype(np.int64)
        rest = (which == 2).nonzero()[0]
        # A damaged block may point anywhere; its checksum tells.
        x[rest] = model.find(np.clip(at.take(rest) - second.take(rest), 0, model.ends[-1] - 1))
        model.compare(x)
        full, _ = lanes.narrow(part, *model.place(x, which, first, second))
        code[full] = (code[full] << WORD) | read(full)
        model.learn(which)
        table[t, :k] = x
        before, last = last[:k], x
    return table.T.ravel()[:n_ids]


def compress(ids: np.ndarray) -> bytes:
    """Ids below 65,536 as bytes: a head, then each block's head, words per lane, and words."""
    if len(ids) and ids.max() >= 1 << 16:
        raise ValueError("ids must be below 65536")
    out = [MAGIC, struct.pack("<I", -(-len(ids) // BLOCK))]
    for k in range(0, len(ids), BLOCK):
        part = ids[k : k + BLOCK]
        size = int(part.max()) + 1
        counts, words = _encode(part, size)
        out += [struct.pack("<IIII", len(part), size, len(words), zlib.crc32(part.astype("<u4").tobytes()))]
        out += [counts.astype("<u2").tobytes(), words.astype("<u4").tobytes()]
    return b"".join(out)


def decompress(data: bytes) -> np.ndarray:
    """The ids that ``compress`` was given; raises ValueError where a checksum doesn't hold."""
    magic = data[: len(MAGIC)]
    if magic not in SHAPES:
        raise ValueError("not a token block file")
    (blocks,) = struct.unpack_from("<I", data, len(MAGIC))
    at, out = len(MAGIC) + 4, [np.zeros(0, "<u4")]
    for _ in range(blocks):
        n, size, n_words, crc = struct.unpack_from("<IIII", data, at)
        lanes = _shape(n, magic)[0]
        counts = np.frombuffer(data, "<u2", lanes, at + 16).astype(np.int64)
        at += 16 + 2 * lanes
        out.append(_decode(n, size, counts, np.frombuffer(data, "<u4", n_words, at), magic).astype("<u4"))
        at += 4 * n_words
        if zlib.crc32(out[-1].tobytes()) != crc:
            raise ValueError("a block is damaged")
    return np.concatenate(out)
