"""Steps of a long job, each written once to the shared checkpoint folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from reviewscope.session import work_path


def free_finished(spark: SparkSession) -> None:
    """Give back the disk space of finished steps.

    Spark removes a step's shuffle files when the JVM collects the objects that stand for them. Left
    alone it does so rarely, and a job of many steps holds the files of them all.
    """
    gc.collect()  # Python's handles first
    spark._jvm.System.gc()


class Step:
    """A table computed once: ``rows`` reads it back, ``drop`` removes it when it is no longer read."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        free_finished(spark)
        self._path = work_path(spark, "steps", unique=True)
        df.write.option("compression", "zstd").parquet(self._path)
        self.rows = spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def settle(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table and read back."""
    return Step(df).rows
