"""Session construction and the shared work folder.

Jobs that must write intermediate tables (streaming checkpoints, quarantine
tables, versioned merge logs) put them under the cluster's shared checkpoint
folder, read from the session's ``spark.checkpoint.dir`` setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Defaults sized for large inputs: many shuffle partitions that adaptive execution
# coalesces to ~128 MiB each at run time, 128 MiB scan splits, skewed shuffle
# partitions split automatically, epoch-second conversions pinned to UTC, and
# checkpoint files removed by Spark once nothing refers to them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "reviewscope",
    master: str | None = None,
    conf: dict | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and no web UI.

    ``shuffle_partitions`` is the initial shuffle width; for a cluster, a few times
    the total core count (adaptive execution then merges small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (a single
    machine, as in tests), a fresh folder is made and set as the checkpoint folder.
    On a cluster the setting is required: the folder must be shared, so this
    library never invents a machine-local one there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and jdir.isDefined():
        root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="reviewscope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for the small aggregates that several outputs of one job read: every later
    action reads the checkpoint files in the shared folder, so the source is scanned
    once, and a lost executor does not force a rescan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder, optionally made unique per run."""
    segs = [checkpoint_root(spark), *parts]
    if unique:
        segs.append(uuid.uuid4().hex[:12])
    return "/".join(s.strip("/") if i else s for i, s in enumerate(segs))
