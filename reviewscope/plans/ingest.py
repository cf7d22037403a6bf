"""Export ingest: raw CSV records to a typed review table plus a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from reviewscope.plans.storage import path_exists
from reviewscope.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from reviewscope.sources.exports import classify_records

OUTCOME = "outcome"


def ingest_records(records: DataFrame, out_dir: str, *keep: str) -> None:
    """Classify every record once and write both tables in a single pass.

    The output folder holds ``outcome=valid`` (the 24 typed columns plus file_name and
    line_no) and ``outcome=rejected`` (file_name, line_no, line, reason). Header and
    blank records reach neither. Both keep the record columns named in ``keep`` too. Earlier
    output at ``out_dir`` is replaced.
    """
    classified = classify_records(records, *keep)
    ok = F.col("reason").isNull()
    out = classified.select(
        *[F.when(ok, F.col(c)).alias(c) for c in REVIEW_COLUMNS],
        "file_name",
        "line_no",
        *keep,
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(ok, F.lit("valid")).otherwise(F.lit("rejected")).alias(OUTCOME),
    )
    out.write.mode("overwrite").partitionBy(OUTCOME).parquet(out_dir)


INGESTED_SCHEMA = T.StructType(
    [*REVIEW_SCHEMA.fields, T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _read_part(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # A partition with no rows is never written; it reads as an empty table.
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.fieldNames())


def read_ingested(spark: SparkSession, out_dir: str, *keep: str) -> DataFrame:
    """The typed review table written by :func:`ingest_records`, with the whole-number columns ``keep``."""
    schema = T.StructType([*INGESTED_SCHEMA.fields, *(T.StructField(c, T.LongType()) for c in keep)])
    return _read_part(spark, f"{out_dir.rstrip('/')}/{OUTCOME}=valid", schema)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined records written by :func:`ingest_records`."""
    return _read_part(spark, f"{out_dir.rstrip('/')}/{OUTCOME}=rejected", QUARANTINE_SCHEMA)


def export_ingest(records: DataFrame, out_dir: str) -> DataFrame:
    """Ingest and return the typed review table as written."""
    ingest_records(records, out_dir)
    return read_ingested(records.sparkSession, out_dir)
