"""Row limits for previews and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def limit_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` they are the same on every run.

    An ordered limit plans as a top-k (each task keeps n rows, one task merges them),
    so it stays cheap on any table size. Without an order Spark promises no particular
    rows, so use it for looking, not for results.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
