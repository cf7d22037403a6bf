"""CSV readers and writers for review tables.

Review exports double their quotes (RFC 4180), so every reader defaults to
``escape='"'``; Spark's default backslash escape shifts fields whenever a review
holds ``""`` or ends with a backslash. ``multiLine`` and ``lineSep`` stay opt-in:
``multiLine`` makes each file a single split, which would put a whole large file
on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from reviewscope.schema import HISTOGRAM_SCHEMA, REVIEW_SCHEMA

# Written for NULL: nothing, unquoted. Read as NULL: only that unquoted nothing; the
# read-side marker below is a control sequence that text fields never consist of,
# so a quoted empty string comes back as an empty string.
_READ_NULL_MARKER = "\u0000\u0001\u0000"


def read_options(escape: str = '"', multiline: bool = False, line_sep: str | None = None) -> dict:
    opts = {"header": "true", "escape": escape, "multiLine": str(bool(multiline)).lower()}
    if line_sep is not None:
        opts["lineSep"] = line_sep
    return opts


def scan_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType = REVIEW_SCHEMA,
    escape: str = '"',
    multiline: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Read headed review CSVs with a fixed schema, binding columns by position.

    Values that do not fit their type become NULL (PERMISSIVE mode). Pass
    ``escape='\\\\'`` to reproduce Spark's default quoting, ``multiline=True`` for
    files whose quoted text holds line feeds and ``line_sep='\\n'`` to keep bare
    carriage returns inside records.
    """
    return spark.read.options(**read_options(escape, multiline, line_sep)).schema(schema).csv(path)


def scan_csv_quoted(spark: SparkSession, path: str, multiline: bool = False, line_sep: str | None = None) -> DataFrame:
    """Typed read that keeps quoted text with commas and doubled quotes intact."""
    return scan_csv_typed(spark, path, escape='"', multiline=multiline, line_sep=line_sep)


def _no_data(exc: AnalysisException) -> bool:
    return "UNABLE_TO_INFER_SCHEMA" in str(exc)


def scan_csv_inferred(spark: SparkSession, path: str, multiline: bool = True, escape: str = '"') -> DataFrame:
    """Read headed CSVs taking names from the header and types from a full pass of inference.

    A folder without data files reads as a table with no columns and no rows.
    """
    try:
        return (
            spark.read.options(**read_options(escape, multiline))
            .option("inferSchema", "true")
            .option("samplingRatio", "1.0")
            .csv(path)
        )
    except AnalysisException as exc:
        if _no_data(exc):
            return spark.createDataFrame([], T.StructType([]))
        raise


def schema_report(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, nullable) for each column of ``df``'s schema."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Size in bytes and line count of every text file under ``path``.

    One distributed pass with ``spark.read.text``; the file name and size come
    from the hidden ``_metadata`` column, so no file is opened on the driver.
    """
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_size").alias("size_bytes"),
        )
        .groupBy("file_path", "file_name", "size_bytes")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def write_csv_lossless(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder that reads back exactly with :func:`read_csv_lossless`.

    Leading and trailing spaces are kept, NULL is written as an unquoted empty
    field and an empty string as ``""``. Earlier output at ``path`` is replaced.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_lossless(spark: SparkSession, path: str, schema: T.StructType = REVIEW_SCHEMA) -> DataFrame:
    """Read a folder written by :func:`write_csv_lossless` back with ``schema``.

    Needs ``multiLine`` because text may hold line feeds; each part file is then
    one split, so parallelism follows the number of part files written.
    """
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", _READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def sink_csv_overwrite(df: DataFrame, path: str, header: bool = False) -> None:
    """Write a result as a folder of CSV parts, replacing earlier output."""
    df.write.mode("overwrite").option("header", str(header).lower()).option("escape", '"').csv(path)


def sink_csv_per_game(wide: DataFrame, path: str) -> None:
    """One headed CSV per game, rows ordered by length, in ``appid=<id>`` folders.

    Hash-partitions by game so each game's rows land in one task, sorts them
    there, and lets the partitioned writer open one file per game.
    """
    (
        wide.repartition("appid")
        .sortWithinPartitions("appid", F.col("review_length").asc_nulls_first())
        .write.mode("overwrite")
        .partitionBy("appid")
        .option("header", "true")
        .csv(path)
    )


def scan_game_histograms(spark: SparkSession, path: str, flat: bool = False) -> DataFrame:
    """Load saved per-game wide histograms into (appid, review_length, negative_reviews, positive_reviews).

    The game id comes from the ``appid=<id>`` folder. With ``flat=True`` the files are
    instead named ``graphing_data<appid>.csv`` with columns ``review_length, 0, 1``
    (counts possibly written as ``10.0``); the id is then taken from the file name.
    """
    if not flat:
        try:
            df = spark.read.option("header", "true").csv(path)
        except AnalysisException as exc:
            if _no_data(exc):  # no game had any rows
                return empty_histogram(spark)
            raise
        df = trim_column_names(df)
        return df.select(
            F.col("appid").cast("int").alias("appid"),
            F.col("review_length").cast("int").alias("review_length"),
            F.col("negative_reviews").cast("double").cast("long").alias("negative_reviews"),
            F.col("positive_reviews").cast("double").cast("long").alias("positive_reviews"),
        )
    raw = spark.read.option("header", "true").csv(path)
    df = trim_column_names(raw.select("*", F.col("_metadata.file_name").alias("_file")))
    appid = F.regexp_extract(F.col("_file"), r"graphing_data(\d+)\.csv", 1).cast("int")
    return df.select(
        appid.alias("appid"),
        F.col("review_length").cast("double").cast("int").alias("review_length"),
        F.col("0").cast("double").cast("long").alias("negative_reviews"),
        F.col("1").cast("double").cast("long").alias("positive_reviews"),
    )


def empty_histogram(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTOGRAM_SCHEMA)
