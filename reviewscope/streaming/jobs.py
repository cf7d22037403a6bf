"""Running aggregates, latest-version upkeep and continuous export ingest.

Every job reads a landing folder of Parquet files with ``readStream`` (each file
is picked up once; ``maxFilesPerTrigger`` bounds a micro-batch), keeps its
progress and aggregation state in a checkpoint folder, and writes through
``foreachBatch`` into ``<out>/changes/batch_id=<n>``. Writing a micro-batch
overwrites exactly its own folder, so when a batch is replayed after a failure
it lands on the same folder again: the sink is idempotent and the output is
exactly once. Readers take the newest row per key across the change folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.functions.columns import sentiment_label, text_length, utc_day
from reviewscope.operators.versions import latest_versions
from reviewscope.plans.storage import list_children, path_exists
from reviewscope.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from reviewscope.sources.exports import classify_records

BATCH_ID = "batch_id"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def read_landing(
    spark: SparkSession, landing_dir: str, schema: T.StructType = REVIEW_SCHEMA, files_per_batch: int = 1
) -> DataFrame:
    """Stream of the Parquet files landing in ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


# -- aggregations (the same DataFrame code works on a stream and on a table) --


def counts_by_game(reviews: DataFrame) -> DataFrame:
    """Rows per appid (NULL a group), with the positive and negative flag counts."""
    return reviews.groupBy("appid").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("voted_up") == 1).alias("positive_reviews"),
        F.count_if(F.col("voted_up") == 0).alias("negative_reviews"),
    )


def length_histogram_counts(reviews: DataFrame) -> DataFrame:
    """Rows per (sentiment, review_length) for flags 1 and 0."""
    return (
        reviews.filter(F.col("voted_up").isin(0, 1))
        .groupBy(sentiment_label().alias("sentiment"), text_length("review").alias("review_length"))
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def language_counts(reviews: DataFrame) -> DataFrame:
    """Rows per exact language text (NULL a group)."""
    return reviews.groupBy("language").agg(F.count(F.lit(1)).alias("review_count"))


def daily_counts(reviews: DataFrame) -> DataFrame:
    """Rows and positive rows per (UTC creation day, appid), known appids only.

    The day comes from epoch arithmetic, so it is the UTC date in any session time
    zone. The streaming job sums per-batch partial counts, so a row counts in its own
    day however late it arrives.
    """
    return (
        reviews.filter(F.col("appid").isNotNull())
        .groupBy(utc_day("timestamp_created").alias("day"), "appid")
        .agg(F.count(F.lit(1)).alias("review_count"), F.count_if(F.col("voted_up") == 1).alias("positive_reviews"))
    )


# -- sinks --


def _change_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    base = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        rows.write.mode("overwrite").parquet(f"{base}/changes/{BATCH_ID}={batch_id}")

    return write


def run_stream(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    output_mode: str = "update",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start ``stream`` into the change-folder sink; with ``available_now`` it drains
    what has landed (in micro-batches) and stops. Returns the query handle."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_change_writer(out_dir, transform))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _snapshot(spark: SparkSession, out_dir: str) -> tuple[str | None, int]:
    """Newest committed snapshot folder of a stream output and the last batch it covers."""
    base = f"{out_dir.rstrip('/')}/snapshot"
    best = None
    for name in list_children(spark, base):
        if name.startswith("upto=") and path_exists(spark, f"{base}/{name}/_SUCCESS"):
            n = int(name.split("=", 1)[1])
            best = n if best is None or n > best else best
    return (f"{base}/upto={best}", best) if best is not None else (None, -1)


def _changes(spark: SparkSession, out_dir: str, columns: Sequence[str], last: int | None = None) -> DataFrame | None:
    """Change rows newer than the newest snapshot, plus that snapshot as one more batch.

    With ``last``, batches after that one are left out.
    """
    base = f"{out_dir.rstrip('/')}/changes"
    snap, upto = _snapshot(spark, out_dir)
    parts = []
    if path_exists(spark, base):
        new = spark.read.parquet(base).filter(F.col(BATCH_ID) > F.lit(upto))
        if last is not None:
            new = new.filter(F.col(BATCH_ID) <= F.lit(last))
        parts.append(new.select(*columns, BATCH_ID))
    if snap is not None:
        parts.append(spark.read.parquet(snap).select(*columns, F.lit(upto).alias(BATCH_ID)))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _latest_rows(changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    values = [c for c in columns if c not in keys]
    best = F.max(F.struct(F.col(BATCH_ID), *[F.col(c) for c in values])).alias("_b")
    return changes.groupBy(*keys).agg(best).select(*keys, *[F.col("_b")[c].alias(c) for c in values]).select(*columns)


def read_latest(
    spark: SparkSession, out_dir: str, keys: Sequence[str], schema: T.StructType, last: int | None = None
) -> DataFrame:
    """Current output: for every key, its row from the newest micro-batch that emitted it.

    One aggregation over the newest snapshot and the change folders after it (max over
    a struct led by the batch id), so a key updated in many batches is combined map-side.
    """
    changes = _changes(spark, out_dir, schema.fieldNames(), last)
    if changes is None:
        return spark.createDataFrame([], schema)
    return _latest_rows(changes, keys, schema.fieldNames())


def read_summed(
    spark: SparkSession, out_dir: str, keys: Sequence[str], schema: T.StructType, last: int | None = None
) -> DataFrame:
    """Current output of a delta stream: per key, the sum of every micro-batch's partial counts."""
    changes = _changes(spark, out_dir, schema.fieldNames(), last)
    if changes is None:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    return (
        changes.groupBy(*keys)
        .agg(*[F.sum(c).cast(schema[c].dataType).alias(c) for c in values])
        .select(*schema.fieldNames())
    )


def last_batch(spark: SparkSession, out_dir: str) -> int | None:
    """The newest micro-batch whose change folder is complete."""
    base = f"{out_dir.rstrip('/')}/changes"
    ids = [
        int(name.split("=", 1)[1])
        for name in list_children(spark, base)
        if name.startswith(f"{BATCH_ID}=") and path_exists(spark, f"{base}/{name}/_SUCCESS")
    ]
    return max(ids, default=None)


def compact_output(spark: SparkSession, out_dir: str, read: Callable[[int], DataFrame], upto: int | None = None) -> str | None:
    """Write the output up to micro-batch ``upto``, or the newest complete one, as a snapshot under its number.

    ``read`` gives the output as of a micro-batch. The number is chosen first, so a batch
    that lands meanwhile is in neither the snapshot nor what it is said to cover. Readers
    then start from the snapshot and only read change folders written after it. Nothing is
    deleted; older folders are simply no longer read.
    """
    last = last_batch(spark, out_dir) if upto is None else upto
    if last is None:
        return None
    snap, covered = _snapshot(spark, out_dir)
    if covered >= last:
        return snap
    path = f"{out_dir.rstrip('/')}/snapshot/upto={last}"
    read(last).write.mode("overwrite").parquet(path)
    return path


# -- jobs --

GAME_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("appid", T.IntegerType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("positive_reviews", T.LongType()),
        T.StructField("negative_reviews", T.LongType()),
    ]
)
LENGTH_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("sentiment", T.StringType()),
        T.StructField("review_length", T.IntegerType()),
        T.StructField("review_count", T.LongType()),
    ]
)
LANGUAGE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("language", T.StringType()), T.StructField("review_count", T.LongType())]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("appid", T.IntegerType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("positive_reviews", T.LongType()),
    ]
)

# name -> (aggregation, key columns, output schema, how the output is kept):
# "state" runs the aggregation as a stateful stream (update mode, state in the
# checkpoint) and keeps the newest value per key; "delta" aggregates each micro-batch
# on its own and sums the per-batch partial counts on read, which stays exact for
# rows arriving arbitrarily late without holding unbounded state.
STREAM_AGGREGATES = {
    "counts_by_game": (counts_by_game, ["appid"], GAME_COUNTS_SCHEMA, "state"),
    "length_histogram": (length_histogram_counts, ["sentiment", "review_length"], LENGTH_COUNTS_SCHEMA, "state"),
    "language_counts": (language_counts, ["language"], LANGUAGE_COUNTS_SCHEMA, "state"),
    "daily_counts": (daily_counts, ["day", "appid"], DAILY_SCHEMA, "delta"),
}


def start_aggregate_stream(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the running aggregate ``name`` over the landing folder.

    With ``available_now`` the query drains what has landed and stops by itself;
    otherwise it keeps running and picks up new files as they land.
    """
    build, _, _, mode = STREAM_AGGREGATES[name]
    source = read_landing(spark, landing_dir, files_per_batch=files_per_batch)
    if mode == "delta":
        return run_stream(
            source, out_dir, checkpoint_dir, output_mode="append", transform=build,
            available_now=available_now, processing_time="0 seconds",
        )
    return run_stream(build(source), out_dir, checkpoint_dir, available_now=available_now, processing_time="0 seconds")


def read_aggregate(spark: SparkSession, name: str, out_dir: str, last: int | None = None) -> DataFrame:
    _, keys, schema, mode = STREAM_AGGREGATES[name]
    reader = read_summed if mode == "delta" else read_latest
    return reader(spark, out_dir, keys, schema, last)


def compact_aggregate(spark: SparkSession, name: str, out_dir: str) -> str | None:
    """Snapshot the current output of the running aggregate ``name``."""
    return compact_output(spark, out_dir, lambda last: read_aggregate(spark, name, out_dir, last))


def start_latest_reviews_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Upsert arriving review versions by recommendationid (newer timestamp_updated wins).

    Each micro-batch is reduced to its latest version per review before it is
    written; readers merge across batches with :func:`read_latest_reviews`.
    """
    stream = read_landing(spark, landing_dir, files_per_batch=files_per_batch)
    return run_stream(
        stream,
        out_dir,
        checkpoint_dir,
        output_mode="append",
        transform=lambda b: latest_versions(b.select(*REVIEW_COLUMNS)),
        available_now=available_now,
        processing_time="0 seconds",
    )


def read_latest_reviews(spark: SparkSession, out_dir: str, last: int | None = None) -> DataFrame:
    """The maintained table: newest version per review over the snapshot and later changes."""
    changes = _changes(spark, out_dir, REVIEW_COLUMNS, last)
    if changes is None:
        return spark.createDataFrame([], REVIEW_SCHEMA)
    return latest_versions(changes.select(*REVIEW_COLUMNS))


def compact_latest_reviews(spark: SparkSession, out_dir: str) -> str | None:
    """Snapshot the maintained latest-version table."""
    return compact_output(spark, out_dir, lambda last: read_latest_reviews(spark, out_dir, last))


def _ingest_batch(out_dir: str):
    base = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ok = F.col("reason").isNull()
            classified.filter(ok).select(*REVIEW_COLUMNS, "file_name", "line_no").write.mode("overwrite").parquet(
                f"{base}/valid/{BATCH_ID}={batch_id}"
            )
            classified.filter(~ok).select("file_name", "line_no", "line", "reason").write.mode("overwrite").parquet(
                f"{base}/rejected/{BATCH_ID}={batch_id}"
            )
        finally:
            classified.unpersist()

    return write


def start_export_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Ingest export-record files as they land: valid rows to ``<out>/valid``, the rest
    to ``<out>/rejected``, each micro-batch in its own idempotently overwritten folder."""
    stream = read_landing(spark, landing_dir, RECORD_SCHEMA, files_per_batch)
    writer = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_ingest_batch(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def read_stream_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    base = f"{out_dir.rstrip('/')}/valid"
    cols = [*REVIEW_COLUMNS, "file_name", "line_no"]
    if not path_exists(spark, base):
        schema = T.StructType([*REVIEW_SCHEMA.fields, RECORD_SCHEMA["file_name"], RECORD_SCHEMA["line_no"]])
        return spark.createDataFrame([], schema)
    return spark.read.parquet(base).select(*cols)
