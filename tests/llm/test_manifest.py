"""The Merkle manifest against a plain-Python tree, on rows made up here."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reviewscope.llm.manifest import check_documents, write_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _climbs(hashes):
    """The top hash, and for each leaf its siblings on the way up, level by level."""
    paths, level, row = [[] for _ in hashes], 0, hashes
    while len(row) > 1:
        for i, path in enumerate(paths):
            path += row[(i >> level) ^ 1 :][:1]
        row, level = [_hash(*row[i : i + 2]) for i in range(0, len(row), 2)], level + 1
    return row[0], paths


def _expected(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], _leaf(r))):
        groups[row[2]].append(row)
    ordered = [groups[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    trees = [_climbs([_leaf(r) for r in g]) for g in ordered]
    root, above = _climbs([top for top, _ in trees])
    return {
        r[0]: (_leaf(r), top, root, _hash(*path, *over))
        for g, (top, paths), over in zip(ordered, trees, above) for r, path in zip(g, paths)
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 130, "é": 65, "z": 64, None: 3, "": 1}, {"en": 4200, "fr": 2}, {f"l{i}": 1 for i in range(70)}])
def test_manifest_equals_a_plain_tree(spark, scratch, sizes):
    rows = [(1000 * g - i, [None, "s"][i % 2], lang, i or None, "tëxt" * (i % 3)) for g, (lang, n) in enumerate(sizes.items(), 9) for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    write_manifest(docs.withColumn("key", F.lit(1)).withColumn("leaf", F.lit("x")), f"{scratch}/m")
    # The copy: every row of even length gains a character, one in five is gone.
    copy = docs.withColumn("n_chars", F.expr("if(n_chars % 2 = 0, n_chars + 1, n_chars)")).where("doc_id % 5 <> 0")
    got = {r.doc_id: r for r in check_documents(spark, f"{scratch}/m", copy).collect()}
    want = _expected(rows)
    assert {k: (r.leaf, r.subroot, r.root, r.proof_sha256) for k, r in got.items()} == want
    for doc_id, _, _, n, _ in rows:
        there, same = doc_id % 5 != 0, n is None or n % 2 == 1
        assert got[doc_id].verified == (there and same)
        assert (got[doc_id].folded_root == got[doc_id].root) == (there and same)
        assert (got[doc_id].folded_root is None) == (not there)


def test_repeated_and_null_keys(spark, scratch):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 2, "y"), (None, None, None, None, None)]
    write_manifest(spark.createDataFrame(rows, SCHEMA), f"{scratch}/m")
    assert [r.verified for r in check_documents(spark, f"{scratch}/m", spark.createDataFrame(rows, SCHEMA)).collect()] == [True] * 4
    changed = spark.createDataFrame([(1, "a", "en", 1, "x"), (1, "a", "en", 3, "y"), (None, "new", None, None, None)], SCHEMA)
    assert sorted(r.verified for r in check_documents(spark, f"{scratch}/m", changed).collect()) == [False, False, True, True]


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    write_manifest(none, f"{scratch}/m")
    assert check_documents(spark, f"{scratch}/m", none).collect() == []
