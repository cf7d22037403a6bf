"""Totals over everything earlier, for keys with any number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.columns import SECONDS_PER_DAY


def earlier_totals(points: DataFrame, key: str, time: str, combine, *columns: str) -> DataFrame:
    """Add ``<column>_before``: each column combined over the key's points at earlier times, or NULL.

    ``points`` has one row per key and second; ``combine`` is F.sum or F.max. A key's time is cut
    into days that are handled apart, each at most 86,400 rows; what a day starts from is
    carried over from one total per day. So a key with most of the rows spreads over many tasks.
    """
    day = F.floor(F.col(time) / SECONDS_PER_DAY)
    dated = points.withColumn("_day", day)
    totals = dated.groupBy(key, "_day").agg(*[combine(c).alias(c) for c in columns])
    before_day = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(key, "_day", *[combine(c).over(before_day).alias(f"_start_{c}") for c in columns])
    in_day = Window.partitionBy(key, "_day").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)

    def both(column: str) -> Column:
        start, since = F.col(f"_start_{column}"), F.col(f"_since_{column}")
        joined = F.greatest(start, since) if combine is F.max else F.coalesce(start + since, start, since)
        return joined.alias(f"{column}_before")

    since = dated.select("*", *[combine(c).over(in_day).alias(f"_since_{c}") for c in columns])
    return since.join(starts, [key, "_day"]).select(*points.columns, *map(both, columns))
