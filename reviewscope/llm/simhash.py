"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``max_bits`` of each other agree in at least ``8 - max_bits`` of their
eight bytes. An index from sets of so many byte positions and their values to fingerprints brings
exactly the pairs with enough equal bytes together, and these are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.llm.components import connected_components
from reviewscope.llm.text import slices, texts_of
from reviewscope.session import materialize

# Fingerprints under one index key that are compared pair by pair; longer lists are linked
# through shared midpoints instead, which finds the same components.
LIST_SIZE = 64


def simhash(text: bytes, shingle: int = 4) -> int:
    """Fingerprint of a text: a bit is set if more than half of the shingles' hashes set it.

    Words are runs between ASCII white space, with A-Z lower-cased. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fp): the signed 64-bit fingerprint of every row's whole text; null reads as empty."""
    kept = docs.select(key, F.col(text).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "__text"):
            found = [simhash(t.encode(), shingle) for t in texts_of(part, "__text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], [key, "fp"])

    return kept.mapInArrow(run, f"`{key}` {kept.dtypes[0][1]}, fp long")


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` exactly as all pairs within
    ``max_bits`` (0, 2 or 4) would.

    Lists of up to LIST_SIZE fingerprints under an index key are compared pair by pair. Every
    fingerprint of a longer list is sent to all points within half of ``max_bits``: two
    fingerprints meet in one if, and only if, they are linked, and each links to the least
    one there. Both ways cost work in proportion to the number of fingerprints.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    sets = list(combinations(range(8), 8 - max_bits))  # linked fingerprints agree in all bytes of one
    mask = lambda places: sum(255 << (8 * p) for p in places)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    keys = F.array(*[
        F.struct(F.lit(i).alias("at"), F.col("fp").bitwiseAND(F.lit(signed(mask(s)))).alias("bytes")) for i, s in enumerate(sets)
    ])
    index = distinct.select("fp", F.explode(keys).alias("k")).select("fp", "k.at", "k.bytes")
    lists = index.groupBy("at", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    lists = materialize(lists)
    short = index.join(lists.where(F.col("n") <= LIST_SIZE), ["at", "bytes"]).select("at", "bytes", "fp")
    grouped = short.groupBy("at", "bytes").agg(F.sort_array(F.collect_list("fp")).alias("fps"))
    # A pair that agrees in more bytes than it must shares several keys, and counts under the first alone:
    # there it differs in every byte that comes before the key's last one and isn't in the key.
    between = F.array(*[F.array(*[F.lit(signed(mask([p]))) for p in range(max(s, default=0)) if p not in s]).cast("array<long>") for s in sets])
    differ = lambda a, b: F.forall(F.element_at(between, F.col("at") + 1), lambda byte: a.bitwiseXOR(b).bitwiseAND(byte) != 0)
    bits = lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= max_bits
    near = grouped.select("at", "fps", F.explode("fps").alias("a")).select(
        "a", F.explode(F.filter("fps", lambda b: (b > F.col("a")) & bits(F.col("a"), b) & differ(F.col("a"), b))).alias("b")
    )

    long = index.join(lists.where(F.col("n") > LIST_SIZE).select("at", "bytes"), ["at", "bytes"], "left_semi").select("fp").distinct()
    points = long.select("fp", F.col("fp").alias("point"), F.lit(-1).alias("bit"))
    for _ in range(max_bits // 2):  # bits in rising order; bit 64 stands for no flip
        points = points.select("fp", "point", F.explode(F.expr("sequence(least(bit + 1, 64), 64)")).alias("bit")).withColumn(
            "point", F.col("point").bitwiseXOR(F.expr("if(bit < 64, shiftleft(1L, bit), 0L)"))
        )
    # At most 2,081 fingerprints lie within two bits of a point.
    met = points.select(F.col("fp").alias("a"), F.min("fp").over(Window.partitionBy("point")).alias("b")).where("a <> b")
    return near.select("a", "b").unionAll(met).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fp, component_id): each document with the smallest key reachable over links.

    Documents with equal fingerprints, texts without words included, are linked. Repeated
    rows stay; an empty table gives no rows; ``key`` must not be null.
    """
    prints = materialize(fingerprints(docs, shingle, key, text))
    distinct = materialize(prints.groupBy("fp").agg(F.min(key).alias("first")))
    found = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    # The component of fingerprints, named by the smallest key of its documents.
    classes = distinct.join(found, distinct.fp == found.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(key, "fp", "component_id")
