"""Groups the spelling variants of a corpus's words: each rare spelling leads to a common one.

Words one letter apart are found with Gram matrices. Words are counted per letter, and the
product of two blocks of such counts gives the squared distances of all their pairs. One
inserted or deleted letter changes the distance by one, a replaced letter by two at most, so only
pairs at most two apart in blocks of equal or adjacent length are compared letter by letter.

Blocks also hold the same number of letters of each of six letter classes. One edit adds a letter
to a class, takes one away or moves one, so a block only meets the few that fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.session import materialize

# A word is a longest run of ASCII letters and the characters from U+00C0 to U+00FF. In Latin-1
# each is one byte; A to Z become a to z, and every other byte becomes a space.
_LETTERS = [*range(97, 123), *range(192, 256)]
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c in _LETTERS else 32 for c in range(256))
MAX_KINDS = 500_000  # distinct words that a task keeps before it passes their counts on
BLOCK = 2048  # words in a block, about
CLASSES = 6  # a letter's class is its code modulo this
BITS = 10  # for the number of letters of a class; it wraps around beyond them


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in order, lower-cased in A to Z only, as Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(WORD_BYTES).split()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all texts; null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush():
            names = [w.decode("latin-1") for w in seen]
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen: dict[bytes, int] = {}
        for batch in batches:
            for value in batch.column(0):
                for word in words_of(value.as_py()):
                    seen[word] = seen.get(word, 0) + 1
                if len(seen) >= MAX_KINDS:
                    yield flush()
                    seen = {}
        yield flush()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _key(counts: np.ndarray) -> np.ndarray:
    """One number for the letters per class in each row."""
    return (counts % (1 << BITS)) @ (1 << BITS * np.arange(CLASSES))


def _classes(key: np.ndarray) -> np.ndarray:
    return key[:, None] >> BITS * np.arange(CLASSES) & (1 << BITS) - 1


def _moves() -> np.ndarray:
    """What one edit adds to the letters per class, one of each two opposites: nothing, a letter, or one
    letter moved to another class."""
    one = np.eye(CLASSES, dtype=int)
    return np.array([0 * one[0], *one, *(one[a] - one[b] for a in range(CLASSES) for b in range(a))])


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
        sizes = np.fromiter(map(len, words), int, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8) % CLASSES
        counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * CLASSES + letters, minlength=CLASSES * len(words))
        keys = _key(counts.reshape(-1, CLASSES))
        yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(sizes), pa.array(keys)], ["word", "n", "size", "key"])


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each kind of block, the kinds whose words may be one edit away."""
    moves = _moves()
    for batch in batches:
        size, key = (np.repeat(batch.column(c).to_numpy(), len(moves)) for c in ("size", "key"))
        step = np.tile(moves, (len(batch), 1))
        columns = [size, key, np.repeat(batch.column("blocks").to_numpy(), len(moves)), size + step.sum(axis=1), _key(_classes(key) + step)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["size", "key", "blocks", "size_b", "key_b"])


def _letter_counts(words: np.ndarray) -> np.ndarray:
    """Letters per word, counted by code modulo 32: that keeps a to z apart and never adds distance."""
    n = len(words)
    return np.bincount((np.arange(n)[:, None] * 32 + words % 32).ravel(), minlength=32 * n).reshape(n, 32).astype(np.float32)


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of two letter matrices, b's words as long as a's or one longer, that one edit parts."""
    x, y = _letter_counts(a), _letter_counts(b)
    apart = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(apart < 2.5)
    one, other = a[i], b[j]
    size = a.shape[1]
    if b.shape[1] == size:
        edits = (one != other).sum(axis=1)
        return i[edits == 1], j[edits == 1]
    until = lambda same: np.where(same.all(axis=1), size, (~same).argmax(axis=1))
    near = until(one == other[:, :-1]) + until((one == other[:, 1:])[:, ::-1]) >= size
    return i[near], j[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) both ways for every near pair of the two blocks of each row."""
    for batch in batches:
        for row in batch.to_pylist():
            a, b = (np.frombuffer(row[w], np.uint8).reshape(-1, row[s]) for w, s in (("words", "size"), ("words_b", "size_b")))
            i, j = near_pairs(a, b)
            if row["same"]:
                i, j = i[i < j], j[i < j]
            if len(i):
                left, right = (np.char.decode(np.ascontiguousarray(m[k]).view(f"S{m.shape[1]}").ravel(), "latin-1") for m, k in ((a, i), (b, j)))
                n, n_b = np.array(row["ns"]), np.array(row["ns_b"])
                columns = [np.append(left, right).astype(object), np.append(right, left).astype(object), np.append(n_b[j], n[i])]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2])], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of the distinct ``words`` (word, n) that one edit parts, both ways.

    A kind of block with many words is split, and every pair of its parts is a row of its own.
    """
    keyed = materialize(words.mapInArrow(_with_keys, "word string, n long, size long, key long"))
    kinds = materialize(keyed.groupBy("size", "key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    member = F.sort_array(F.collect_list(F.struct("word", "n")))
    blocks = keyed.join(kinds, ["size", "key"]).groupBy("size", "key", F.pmod(F.xxhash64("word"), "blocks").alias("block")).agg(member.alias("m"))
    blocks = materialize(blocks.select("size", "key", "block", F.encode(F.array_join("m.word", ""), "ISO-8859-1").alias("words"), F.col("m.n").alias("ns")))
    partners = kinds.mapInArrow(_partners, "size long, key long, blocks long, size_b long, key_b long")
    itself = (F.col("size") == F.col("size_b")) & (F.col("key") == F.col("key_b"))
    other = kinds.select(F.col("size").alias("size_b"), F.col("key").alias("key_b"), F.col("blocks").alias("blocks_b"))
    pairs = partners.join(other, ["size_b", "key_b"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumn("block_b", F.explode(F.sequence(F.when(itself, F.col("block")).otherwise(0), F.col("blocks_b") - 1)))
    pairs = pairs.withColumn("same", itself & (F.col("block") == F.col("block_b"))).drop("blocks", "blocks_b")
    beside = blocks.toDF(*[f"{c}_b" for c in blocks.columns])
    met = pairs.join(blocks, ["size", "key", "block"]).join(beside, ["size_b", "key_b", "block_b"])
    return met.select("size", "size_b", "words", "words_b", "ns", "ns_b", "same").mapInArrow(_compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the links (word, form) end. Each round doubles the steps that were followed."""
    reached = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not reached.where("moved").isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialize(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return reached.select("word", "root")


def group_spellings(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``min_length`` letters found ``min_count`` times.

    ``n_near`` is the number of such words one edit away. The most frequent of them, the first in
    code-point order if several are, is the word's ``form`` if found at least ``ratio`` times as often.
    ``root`` is the last form of the chain that starts at the word, or the word itself. Null and
    empty texts add no words, repeated rows count each time, and a table without words gives no rows.
    """
    words = materialize(word_counts(docs, text).where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    linked = (-F.col("best.less")) >= ratio * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(linked, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(linked, -F.col("best.less")).alias("form_n")
    ))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
