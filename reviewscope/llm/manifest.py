"""A Merkle manifest of a document table: stored once, then any copy is checked against it.

Every row is a leaf. Leaves of one group (a language) stand in key order under the group's
root, and the group roots, in group order, stand under the table's root. A node's hash is the
SHA-256 of the hashes of its one or two children, as lowercase hex text.

The nodes are stored twelve levels to a step: a node row knows its siblings on those levels and
the node that it leads to. A recursive query then climbs from every leaf to the root with few
joins, appends the siblings it meets and folds the copy's hash with them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.llm.steps import free_finished, settle

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 12  # a step's upper nodes are a 4096th of its nodes, and each step moves every leaf's siblings once
RUN = 1 << LEVELS  # nodes that meet in one node after that many levels
ROOTS = -1  # the tree of the group roots

# From a node to the one that it leads to: the hash folded with the siblings, and the siblings appended.
STEP = """
aggregate({n}.siblings, struct(lower(hex({hash})) AS hash, {n}.place AS place), (a, s) -> struct(
  sha2(if(a.place % 2 = 0, concat(a.hash, lower(hex(s))), concat(lower(hex(s)), a.hash)), 256) AS hash, a.place DIV 2 AS place), a -> unhex(a.hash)),
aggregate({n}.siblings, {proof}, (a, s) -> concat(a, s)), {n}.up_tree, {n}.up_stage, {n}.up_node
"""
CLIMB = f"""
WITH RECURSIVE climb (key, leaf, top, folded, proof, tree, stage, node) AS (
  SELECT key, leaf, CAST(NULL AS BINARY), {STEP.format(n="l", hash="l.now", proof="CAST('' AS BINARY)")} FROM {{leaves}} l
  UNION ALL
  SELECT key, leaf, if(n.tree = {ROOTS} AND n.stage = 0, n.hash, c.top), {STEP.format(n="n", hash="c.folded", proof="c.proof")}
  FROM climb c JOIN {{nodes}} n ON n.tree = c.tree AND n.stage = c.stage AND n.node = c.node)
SELECT key, lower(hex(leaf)) AS leaf, lower(hex(top)) AS subroot, sha2(lower(hex(proof)), 256) AS proof_sha256, lower(hex(folded)) AS folded FROM climb WHERE tree IS NULL
"""


def leaf_hash(columns: tuple[str, ...] = COLUMNS) -> Column:
    """SHA-256 of a row's values in order: a null is ``-``, any other its UTF-8 length, ``:`` and itself."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with ``row``, their number from 0 in the given order (nulls first)."""
    ids = F.monotonically_increasing_id()
    dealt = rows.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    dealt = settle(dealt.withColumn("row", ids.bitwiseAND((1 << 33) - 1)).withColumn("part", F.spark_partition_id()))
    sizes = dealt.groupBy("part").agg(F.count("*").alias("size"))  # a row for each partition
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))
    return dealt.join(F.broadcast(starts), "part").withColumn("row", F.col("row") + F.col("start")).drop("part", "start")


def _digest(children: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(c.hex().encode() for c in children)).digest()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes every run of nodes up to its top; gives the siblings of each node on the way."""
    for batch in (b.slice(k, 64) for b in batches for k in range(0, len(b), 64)):
        found = {"siblings": [], "top": []}
        for size, hashes in zip(batch.column("size").to_pylist(), batch.column("hashes").to_pylist()):
            levels = LEVELS if size > RUN else (size - 1).bit_length()
            paths: list[list[bytes]] = [[] for _ in hashes]
            row = hashes
            for level in range(levels):
                for i, path in enumerate(paths):
                    beside = (i >> level) ^ 1
                    path.append(row[beside] if beside < len(row) else b"")
                row = [_digest(row[i : i + 2]) for i in range(0, len(row), 2)]
            found["siblings"].append(paths)
            found["top"].append(row[0])
        kinds = {"siblings": pa.list_(pa.list_(pa.binary())), "top": pa.binary()}
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(found[k], t) for k, t in kinds.items())], [*batch.schema.names, *found]
        )


def _store_trees(nodes: DataFrame, path: str) -> DataFrame:
    """Write all levels over ``nodes`` (tree, size, node, place, hash, key); return (tree, hash) of the tops.

    ``size`` is the number of nodes of the tree, ``place`` the node's place in it, and ``node``
    names it. Trees shrink to a 4096th with each stage until one node is left.
    """
    spark, stage, tops, kind = nodes.sparkSession, 0, None, dict(nodes.dtypes)["key"]
    while True:
        grouped = nodes.groupBy("tree", "size", F.expr(f"place DIV {RUN}").alias("run")).agg(
            F.sort_array(F.collect_list(F.struct("place", "node", "hash", "key"))).alias("n")
        ).select("tree", "size", "run", F.col("n.node").alias("nodes"), F.col("n.key").alias("keys"), F.col("n.hash").alias("hashes"))
        schema = f"tree long, size long, run long, nodes array<long>, keys array<{kind}>, hashes array<binary>, siblings array<array<binary>>, top binary"
        free_finished(spark)
        grouped.mapInArrow(_runs, schema).write.parquet(f"{path}/stage={stage}")
        runs = spark.read.parquet(f"{path}/stage={stage}")
        done = runs.where(F.col("size") <= RUN).select("tree", F.col("top").alias("hash"))
        tops = done if tops is None else tops.unionAll(done)
        nodes = runs.where(F.col("size") > RUN).select(
            "tree", F.ceil(F.col("size") / RUN).alias("size"), F.col("run").alias("node"), F.col("run").alias("place"), F.col("top").alias("hash"),
            F.lit(None).cast(kind).alias("key"),
        )
        if nodes.isEmpty():
            return tops
        stage += 1


def write_manifest(docs: DataFrame, path: str, key: str = "doc_id", group: str = "lang", columns: tuple[str, ...] = COLUMNS) -> None:
    """Store the manifest of all rows of ``docs`` in the new folder ``path``.

    Rows that share a key stand in the order of their hashes; null keys and null groups come
    first. An empty table has no root. Other columns than ``columns`` do not count.
    """
    hashed = docs.select(F.col(group).alias("group"), F.col(key).alias("key"), F.unhex(leaf_hash(columns)).alias("leaf"))
    ordered = _numbered(settle(hashed), "group", "key", "leaf")
    # A group's tree is named by its first row, so trees are in group order too.
    trees = ordered.groupBy("group").agg(F.min("row").alias("tree"), F.count("*").alias("size"))
    place = F.col("row") - F.col("tree")
    leaves = ordered.join(trees, ordered["group"].eqNullSafe(trees["group"]))
    tops = _store_trees(leaves.select("tree", "size", place.alias("node"), place.alias("place"), F.col("leaf").alias("hash"), "key"), f"{path}/groups")
    tops = _numbered(tops, "tree")
    count = tops.count()
    above = tops.select(F.lit(ROOTS).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("tree").alias("node"), F.col("row").alias("place"), "hash", F.lit(None).cast("int").alias("key"))
    _store_trees(above, f"{path}/roots").write.parquet(f"{path}/root")


def _nodes(spark: SparkSession, path: str) -> DataFrame:
    """The stored nodes of a folder, each with its siblings and the node that it leads to (none from the root's run)."""
    runs = spark.read.parquet(path)
    last, above = F.col("size") <= RUN, F.when(F.col("tree") != ROOTS, F.lit(ROOTS))
    up = lambda done, more: F.when(last, done).otherwise(more)
    return runs.select("*", F.posexplode(F.arrays_zip("nodes", "keys", "hashes", "siblings")).alias("at", "m")).select(
        "tree", "stage", F.col("m.nodes").alias("node"), F.col("m.keys").alias("key"), F.col("m.hashes").alias("hash"), F.col("m.siblings").alias("siblings"),
        (F.col("run") * RUN + F.col("at")).alias("place"),
        up(above, F.col("tree")).cast("long").alias("up_tree"), up(F.lit(0), F.col("stage") + 1).alias("up_stage"), up(F.col("tree"), F.col("run")).alias("up_node"),
    )


def check_documents(spark: SparkSession, path: str, docs: DataFrame, key: str = "doc_id", columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """One row per leaf of the manifest in ``path``: does the copy ``docs`` still hold its row?

    (key, leaf, subroot, root, proof_sha256, folded_root, verified): the stored hashes, the
    digest of all siblings on the way up, and the root that the copy's row leads to with them.
    A row missing from the copy has no folded root and isn't verified; rows that only the copy
    has are not reported. Of several copy rows with one key, the unaltered one counts for its leaf.
    """
    nodes = _nodes(spark, f"{path}/groups")
    leaves = nodes.where("stage = 0").withColumnRenamed("hash", "leaf")
    given = settle(docs.select(F.col(key).alias("k"), F.unhex(leaf_hash(columns)).alias("now")))
    # Only leaves whose row is gone or altered need the copy's hash; as a rule they are few.
    short = leaves.select("tree", "node", "key", "leaf")
    lost = short.join(given, short["key"].eqNullSafe(given["k"]) & (short["leaf"] == given["now"]), "left_anti")
    other = given.groupBy("k").agg(F.min("now").alias("now"))
    lost = lost.join(other, lost["key"].eqNullSafe(other["k"]), "left").select("tree", "node", "now", F.lit(True).alias("lost"))
    now = F.when(F.col("lost"), F.col("now")).otherwise(F.col("leaf"))
    leaves = settle(leaves.join(settle(lost), ["tree", "node"], "left").withColumn("now", now))
    # A 4096th of the rows: stored on their own, Spark sees their size and sends them to the leaves while they are few.
    above = settle(nodes.where("stage > 0").drop("key").unionAll(_nodes(spark, f"{path}/roots").drop("key")))

    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the default stops at a million rows
    try:
        climbed = settle(spark.sql(CLIMB, leaves=leaves, nodes=above))
    finally:
        spark.conf.set(limit, before)
    root = spark.read.parquet(f"{path}/root").select(F.lower(F.hex("hash")).alias("root"))  # one row
    verified = F.coalesce(F.col("folded") == F.col("root"), F.lit(False))
    return climbed.join(F.broadcast(root)).select(
        F.col("key").alias(key), "leaf", "subroot", "root", "proof_sha256", F.col("folded").alias("folded_root"), verified.alias("verified")
    )
