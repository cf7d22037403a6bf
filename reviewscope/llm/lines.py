"""Drops lines that repeat an earlier line of the corpus, exactly or but for a tenth of the words.

Short lines may differ in one word. Two different lines are one word apart if, and only if, deleting a word from one or both gives
the same words with the gaps in the same place. So each line sends out the hashes of all its
one-word deletions, equal ones meet in a join, and the words of each match are compared.
Only lines that share half of their words with another line can be one word apart; the others
are found first by their halves and send out nothing.

Longer lines may differ in more words. An edit breaks at most one of several runs of RUN words that do
not overlap. So with the runs of every line in one order, and of each line as many from the front as
hold e + 1 that do not overlap, two lines within e edits share one of these. Runs that many lines hold
come last in that order, which keeps the groups small.
A line is compared with the earliest ones of each group, and with the others only if none covers it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.llm.text import hash_strings, offsets_of, ragged, slices, split_lines, split_words, texts_of
from reviewscope.llm.steps import Step, settle

# Shorter lines are compared exactly: one word is too large a part of them.
MIN_WORDS = 4
# One edit is allowed for so many words of the shorter line, and one at least.
WORDS_AN_EDIT = 10
# From here on a line may differ in more than one word.
LONG = 2 * WORDS_AN_EDIT
RUN = 4  # LONG words hold more runs that do not overlap than they may have edits
# Common runs are looked for in a part of the documents; they decide on speed alone.
SAMPLE, COMMON_FROM, MOST_COMMON = 1 / 16, 5, 100_000
BASE = 0x5851F42D4C957F2D
# Bits by which lines that nobody asks for stay out of a join: so many for each line sought, and at most in all.
BITS_A_LINE, MOST_BITS = 8, 1 << 28
NEVER = np.iinfo(np.int64).max
MARKS = [f"marks_{k}" for k in range(4)]  # columns of _word_marks


class _WordSums:
    """Hashes of any stretch of words, from running sums over a slice of lines."""

    def __init__(self, texts: pa.Array):
        rows, codes, words = split_words(pc.ascii_lower(texts))
        self.at = offsets_of(rows, len(texts))
        n = len(codes) + 1
        with np.errstate(over="ignore"):
            self.up = np.cumprod(np.append(np.uint64(1), np.full(n, BASE, np.uint64)))
            self.down = np.cumprod(np.append(np.uint64(1), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)))
            self.codes, self.hashes = codes.astype(np.int64), hash_strings(words)
            self.words = self.hashes[codes]
        self.sums = np.append(np.uint64(0), np.cumsum(self.words * self.down[: n - 1]))

    def stretch(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * self.up[a]

    def without(self, a: np.ndarray, b: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Hash of words a to b but for the one at ``gap``."""
        return self.stretch(a, gap) + self.stretch(gap + 1, b) * self.down[gap - a]


def _word_marks(sums: _WordSums, a: np.ndarray, b: np.ndarray) -> list[pa.Array]:
    """256 bits for the words of each line from a to b of LONG words or more; others have nulls.

    The first, second, third ... of equal words each fall on a bit of their own, and a bit is set
    if an odd number falls on it. So an edit turns two bits at most.
    """
    some = b - a >= LONG
    size = (b - a)[some]
    line = np.repeat(np.arange(len(size)), size)
    key = np.sort(line * (len(sums.hashes) + 1) + sums.codes[ragged(a[some], size)])
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    nth = np.arange(len(key)) - np.repeat(new, np.diff(np.append(new, len(key))))
    place = sums.hashes[key - line * (len(sums.hashes) + 1)] + nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    place = (place ^ (place >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)
    bit, quarter, found = np.uint64(1) << (place & np.uint64(63)), place >> np.uint64(6), []
    for k in range(len(MARKS)):
        marks = np.zeros(len(a), np.uint64)
        if len(size):
            marks[some] = np.bitwise_xor.reduceat(bit * (quarter == k), np.cumsum(size) - size)
        found.append(pa.array(marks.view(np.int64), mask=~some))
    return found


def _signed(values: np.ndarray, *tags: np.ndarray | int) -> pa.Array:
    for tag in tags:
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(tag).astype(np.uint64)
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _runs(sums: _WordSums, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of every run of RUN words of the lines from a to b; these hashes are even."""
    count = np.maximum(b - a - RUN + 1, 0)
    start = ragged(a, count)
    return np.repeat(np.arange(len(a)), count), _signed(sums.stretch(start, start + RUN), RUN).to_numpy() & ~1


def _common_runs(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """(hashes in order, their ranks from 1 on) of runs that many long lines hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "__text"):
            sums = _WordSums(split_lines(texts_of(part, "__text"))[1])
            a, b = sums.at[:-1], sums.at[1:]
            line, runs = _runs(sums, a[b - a >= LONG], b[b - a >= LONG])
            order = np.lexsort((runs, line))
            line, runs = line[order], runs[order]
            new = np.append(True, (line[1:] != line[:-1]) | (runs[1:] != runs[:-1]))[: len(runs)]
            yield pa.RecordBatch.from_arrays([pa.array(runs[new])], ["run"])

    held = docs.select(F.col(text).alias("__text")).sample(SAMPLE, seed=1).mapInArrow(run, "run long").groupBy("run").count()
    top = held.where(F.col("count") >= COMMON_FROM).orderBy("count", "run", ascending=False).limit(MOST_COMMON).collect()
    runs = np.array([r.run for r in reversed(top)], np.int64)
    order = np.argsort(runs)
    return runs[order], order + 1


def _disjoint(rank: np.ndarray) -> np.ndarray:
    """Where runs begin that do not overlap, taken in order of their rank; NEVER marks words where none begins."""
    free = np.concatenate([np.full(RUN, NEVER), rank, np.full(RUN, NEVER)])
    left, taken = np.flatnonzero(free < NEVER), [np.zeros(0, np.int64)]
    near = [d for d in range(1 - RUN, RUN) if d]
    while len(left):
        own, first = free[left], np.ones(len(left), bool)
        for d in near:
            first &= own < free[left + d]
        new = left[first]
        taken.append(new - RUN)
        free[new] = NEVER
        for d in near:
            free[new + d] = NEVER
        left = left[free[left] < NEVER]
    return np.sort(np.concatenate(taken))


def _first_runs(sums: _WordSums, a: np.ndarray, b: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of the runs by which lines of LONG words or more meet those within their edits."""
    size = b - a
    line, runs = _runs(sums, a, np.where(size >= LONG, b, a))
    order = (runs.view(np.uint64) >> np.uint64(2)).view(np.int64)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], runs), len(common[0]) - 1)
        order = np.where(common[0][at] == runs, (1 << 62) + (common[1][at] << 16), order)
    order &= ~0xFFFF
    start = ragged(a, np.bincount(line, minlength=len(a)))
    rank = np.full(sums.at[-1], NEVER)
    rank[start] = order | (start * 40503 & 0xFFFF)  # equal runs of a line are taken in a mixed order
    taken = _disjoint(rank)
    ranks, owner = rank[taken], np.searchsorted(a, taken, side="right") - 1
    by_rank = np.lexsort((ranks, owner))
    ranks, owner = ranks[by_rank], owner[by_rank]
    enough = np.arange(len(owner)) - offsets_of(owner, len(a))[owner] == size[owner] // WORDS_AN_EDIT
    last = np.full(len(a), NEVER)
    last[owner[enough]] = ranks[enough] | 0xFFFF
    kept = order <= last[line]
    return line[kept], runs[kept]


def _half_lines(sums: _WordSums, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of the first and last half of lines that can be one word from one under LONG words.

    A line is the longer of a pair or the shorter one, which have different halves if its size is odd.
    These hashes are odd.
    """
    some = np.flatnonzero((b - a >= MIN_WORDS) & (b - a <= LONG))
    a, b = a[some], b[some]
    lines, hashes = [], []
    for half, given in (((b - a) // 2, slice(None)), ((b - a + 1) // 2, (b - a) % 2 == 1)):
        for begin, side in ((a, 1), (b - half, 2)):
            lines.append(some[given])
            hashes.append(_signed(sums.stretch(begin, begin + half), half, side).to_numpy()[given] | 1)
    return np.concatenate(lines), np.concatenate(hashes)


def line_hashes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, line, full, size, MARKS, hashes) of every line that holds a word; lines count from 0.

    ``MARKS``: see _word_marks.
    ``hashes``: see _half_lines and _first_runs. Of equal lines that are read together, only one has them.
    """
    kept = docs.select(key, F.col(text).alias("__text"))
    shared = docs.sparkSession.sparkContext.broadcast(_common_runs(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "__text"):
            rows, lines = split_lines(texts_of(part, "__text"))
            sums = _WordSums(lines)
            a, b = sums.at[:-1], sums.at[1:]
            number = np.arange(len(rows)) - offsets_of(rows, len(part))[rows]
            some = b > a
            a, b, rows, number = a[some], b[some], rows[some], number[some]
            full = _signed(sums.stretch(a, b), b - a)
            new = np.sort(np.unique(full.to_numpy(), return_index=True)[1])
            found = _half_lines(sums, a[new], b[new]), _first_runs(sums, a[new], b[new], shared.value)
            owner, hashes = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((hashes, owner))
            owner, hashes = new[owner[order]], hashes[order]
            once = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
            ends = pa.array(offsets_of(owner[once], len(a)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), pa.array(number.astype(np.int32)), full,
                 pa.array((b - a).astype(np.int32)), *_word_marks(sums, a, b), pa.ListArray.from_arrays(ends, pa.array(hashes[once]))],
                [key, "line", "full", "size", *MARKS, "hashes"],
            )

    marks = ", ".join(f"{c} long" for c in MARKS)
    return kept.mapInArrow(run, f"`{key}` {kept.dtypes[0][1]}, line int, full long, size int, {marks}, hashes array<long>")


def _deletions(lines: DataFrame) -> DataFrame:
    """(full, at, gap, rest): each line's hash without any one word, and whole with gap -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "words", 1 << 18):
            sums = _WordSums(texts_of(part, "words"))
            a, b = sums.at[:-1], sums.at[1:]
            size = b - a
            line = np.repeat(np.arange(len(part)), size)
            gap = ragged(a, size)
            rest = np.concatenate([sums.without(a[line], b[line], gap), sums.stretch(a, b)])
            line = np.concatenate([line, np.arange(len(part))])
            gap = np.concatenate([gap - a[line[: len(gap)]], np.full(len(part), -1)])
            left = size[line] - (gap >= 0)
            taken = pa.array(line)
            yield pa.RecordBatch.from_arrays(
                [part.column("full").take(taken), part.column("at").take(taken), pa.array(gap.astype(np.int32)), _signed(rest, left)],
                ["full", "at", "gap", "rest"],
            )

    at = dict(lines.dtypes)["at"]
    return lines.mapInArrow(run, f"full long, at {at}, gap int, rest long")


def one_word_apart(a: str, b: str) -> bool:
    """Whether one word inserted, deleted or replaced turns a into b (case of A-Z aside)."""
    x, y = (t.encode().lower().split() for t in (a, b))
    n, m = len(x), len(y)
    if abs(n - m) > 1 or x == y:
        return x == y
    k = 0
    while k < min(n, m) and x[k] == y[k]:
        k += 1
    return x[k + (n >= m) :] == y[k + (m >= n) :]


def few_words_apart(a: str, b: str) -> bool:
    """Whether a becomes b by as many edits of words as the shorter one allows (case of A-Z aside).

    The columns of the edit distance table are kept as bits of its steps up and down.
    """
    x, y = (t.encode().lower().split() for t in (a, b))
    n, m = len(x), len(y)
    most = max(1, min(n, m) // WORDS_AN_EDIT) if min(n, m) >= MIN_WORDS else 0
    # Every word that only one of them has takes an edit.
    if abs(n - m) > most or len(set(x).difference(y)) > most or len(set(y).difference(x)) > most:
        return False
    places: dict[bytes, int] = {}
    for i, word in enumerate(x):
        places[word] = places.get(word, 0) | 1 << i
    mask = (1 << n) - 1
    up, down, edits = mask, 0, n
    for j, word in enumerate(y):
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (mask & ~(level | up)), up & level
        edits += (right_up >> (n - 1) & 1) - (right_down >> (n - 1) & 1)
        if edits - (m - 1 - j) > most:
            return False
        right_up, right_down = (right_up << 1 | 1) & mask, right_down << 1 & mask
        up, down = right_down | (mask & ~(same | down | right_up)), right_up & (same | down)
    return edits <= most


def _verified(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            a, b = part.column("words").to_pylist(), part.column("other").to_pylist()
            yield part.select(["full"]).filter(pa.array([few_words_apart(x, y) for x, y in zip(a, b)], pa.bool_()))

    return pairs.select("full", "words", "other").mapInArrow(run, "full long")


def _meeting(lines: DataFrame, odd: bool) -> DataFrame:
    """(full, hash) of the halves (odd hashes) or the runs (even ones) that different lines share."""
    group = Window.partitionBy("hash")
    held = lines.select("full", F.explode(F.filter("hashes", lambda h: h % 2 != 0 if odd else h % 2 == 0)).alias("hash"))
    held = held.withColumn("a", F.min("full").over(group)).withColumn("b", F.max("full").over(group))
    return held.where("a <> b").select("full", "hash").dropDuplicates(["hash", "full"])


def _words(docs: DataFrame, sought: DataFrame, key: str, text: str) -> DataFrame:
    """(full, at, size, words) of the sought lines (full, at, size), read at their first place.

    Each place sought sets a bit. Lines whose bit is not set take no part in the join.
    """
    sought = settle(sought)
    n_bits = min(MOST_BITS, BITS_A_LINE * sought.count() + 1)
    bit = lambda *place: F.pmod(F.xxhash64(*place), F.lit(n_bits)) + 1
    places = sought.select(F.col(f"at.{key}").alias("__key"), F.col("at.line").alias("__line"), "full", "at", "size")
    marks = places.select(bit("__key", "__line").alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("marks")
    )
    lines = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("__key"), F.posexplode(F.split(text, "\n")).alias("__line", "words"))
    lines = lines.withColumn("bit", bit("__key", "__line")).withColumn("bucket", F.bitmap_bucket_number("bit"))
    lines = lines.withColumn("bit", F.bitmap_bit_position("bit")).join(F.broadcast(marks), "bucket")
    marked = F.expr("getbit(cast(conv(hex(substring(marks, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) = 1")
    found = lines.where(marked).select("__key", "__line", "words").join(places, ["__key", "__line"])
    return found.select("full", "at", "size", "words").dropDuplicates(["full"])


def _covered(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """Lines (full) of the pairs (full, earlier) whose words are close enough."""
    texts = found.select(F.col("full").alias("earlier"), F.col("words").alias("other"))
    return settle(_verified(pairs.join(found, "full").join(texts, "earlier")).distinct())


def _compared(docs: DataFrame, pairs: DataFrame, first: DataFrame, key: str, text: str) -> DataFrame:
    """Lines (full) of the pairs whose words, read from the documents, are close enough."""
    lines = pairs.select("full").unionAll(pairs.select(F.col("earlier").alias("full"))).distinct()
    found = Step(_words(docs, first.join(lines, "full").select("full", "at", "size"), key, text))
    covered = _covered(pairs, found.rows)
    found.drop()
    return covered


def _one_word_pairs(found: DataFrame) -> DataFrame:
    """(full, earlier) for each line that is one word from an earlier one."""
    cut = _deletions(found)
    own = F.struct("at", "full")
    # The earliest line of each (rest, gap), and of each rest as a whole line or as a longer one.
    meet = cut.groupBy("rest", "gap").agg(F.min(own).alias("e"), F.max(own).alias("l"))
    meet = settle(meet.where("e.full <> l.full").unionAll(
        meet.join(meet.where("gap = -1").select("rest"), "rest", "left_semi").where("e.full = l.full")
    ))
    replaced = cut.join(meet.where("gap >= 0").select("rest", "gap", "e"), ["rest", "gap"]).where("full <> e.full").select("full", "e")
    whole = meet.where("gap = -1").select("rest", F.col("e").alias("w"))
    longer = cut.where("gap >= 0").join(whole, "rest").where("full <> w.full")
    inserted = longer.where("w.at < at").select("full", F.col("w").alias("e")).unionAll(
        longer.where("w.at > at").groupBy(F.col("w.full").alias("full")).agg(F.min(own).alias("e"))
    )
    return replaced.unionAll(inserted).select("full", F.col("e.full").alias("earlier")).distinct()


def _near(runs: DataFrame) -> DataFrame:
    """``runs`` with the line ``e`` of which each may be a copy, where there is one.

    An edit turns two marks, or one and the size by one.
    """
    least = F.least("size", "e.size")
    turned = F.abs(F.col("size") - F.col("e.size"))
    for c in MARKS:
        turned += F.bit_count(F.col(c).bitwiseXOR(F.col(f"e.{c}")))
    return runs.where((F.col("e.at") < F.col("at")) & (turned * WORDS_AN_EDIT <= 2 * (least - least % WORDS_AN_EDIT)))


def _first_pairs(runs: DataFrame) -> DataFrame:
    """(full, earlier) of each line and the earliest line that shares a run with it, of all lengths and of its own."""
    e = F.min(F.struct("at", "full", "size", *MARKS))
    leads = F.array(e.over(Window.partitionBy("hash")), e.over(Window.partitionBy("hash", "size")))
    return _near(runs.withColumn("leads", leads).withColumn("e", F.explode("leads"))).select("full", F.col("e.full").alias("earlier"))


def _pairs(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """(full, earlier) of lines that share a run and may match."""
    e = earlier.select("hash", F.struct("at", "full", "size", *MARKS).alias("e"))
    return _near(later.join(e, "hash")).select("full", F.col("e.full").alias("earlier")).distinct()


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lines): the numbers, from 0, of each document's lines that an earlier line covers.

    Lines stand in the order of (key, number). A line goes if an earlier one has the same words,
    or, where both have MIN_WORDS words or more, becomes it by inserting, deleting or replacing
    one word for every WORDS_AN_EDIT of the shorter line, or one at all; an earlier line
    covers later ones even where it goes itself. Case of A-Z and white space do not count.
    Lines without words always stay. Documents without such lines, null texts included, give
    no row; rows that repeat a key are one document's lines twice.
    """
    hashed = Step(line_hashes(docs, key, text))
    # One after the other, so that the disk holds the hashes of one kind at a time.
    shared = [Step(_meeting(hashed.rows, odd)) for odd in (True, False)]
    values = ["size", *MARKS]
    lines = settle(hashed.rows.select(key, "line", "full"))
    first = Step(hashed.rows.groupBy("full").agg(F.min(F.struct(key, "line")).alias("at"), *[F.min(c).alias(c) for c in values]))
    hashed.drop()
    halves = first.rows.join(shared[0].rows.select("full").distinct(), "full", "left_semi")
    found = Step(_words(docs, halves.select("full", "at", "size"), key, text))
    shared[0].drop()
    short = Step(_one_word_pairs(found.rows))
    covered = _covered(short.rows, found.rows)
    found.drop()
    short.drop()
    met = Step(shared[1].rows.join(first.rows, "full"))
    shared[1].drop()
    runs = met.rows
    # The earliest line of a group covers most of the others.
    pairs = Step(_first_pairs(runs).distinct())
    covered = settle(covered.unionAll(_compared(docs, pairs.rows, first.rows, key, text)).distinct())
    others = Step(_pairs(runs.join(covered, "full", "left_anti"), runs).join(pairs.rows, ["full", "earlier"], "left_anti"))
    pairs.drop()
    met.drop()
    near = covered.unionAll(_compared(docs, others.rows, first.rows, key, text)).withColumn("near", F.lit(True))
    others.drop()
    verdict = settle(first.rows.join(near, "full", "left").select("full", "at", "near"))
    first.drop()
    return (
        lines.join(verdict, "full")
        .where(F.col("near") | (F.struct(key, "line") > F.col("at")))
        .groupBy(key)
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the lines that an earlier line covers (see repeated_lines).

    Columns stay as they are. A document of which no word is left goes; one that never had
    any stays.
    """
    gone = repeated_lines(docs, key, text).select(F.col(key).alias("__key"), F.col("lines").alias("__gone"))
    left = F.array_join(
        F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("__gone", i)), "\n"
    )
    return (
        docs.join(gone, F.col(key) == F.col("__key"), "left")
        .withColumn("__left", F.when(F.col("__gone").isNull(), F.col(text)).otherwise(left))
        .where(F.col("__gone").isNull() | F.col("__left").rlike(r"[^\x20\x09-\x0D]"))
        .select(*[F.col("__left").alias(c) if c == text else F.col(c) for c in docs.columns])
    )
