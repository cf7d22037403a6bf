"""Scalar column expressions over review rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(review="review") -> Column:
    """Length of a text in Unicode code points (not bytes, not UTF-16 units).

    Spaces and line breaks count, a combining mark is its own code point and NULL
    stays NULL.
    """
    return F.length(_col(review)).cast("int")


def minutes_to_hours(minutes) -> Column:
    """Floating-point minutes / 60, unrounded."""
    return _col(minutes).cast("double") / F.lit(60.0)


def coerce_numeric(text) -> Column:
    """Read a text field as a 64-bit count the way a text tool sums it.

    An optional minus followed by ASCII digits counts as its value; anything else
    (blank, ``12abc``, ``10.0``, `` 7``, digits outside ASCII, out of range) counts as 0.
    """
    c = _col(text).cast("string")
    return F.when(c.rlike(r"\A-?[0-9]+\z"), F.coalesce(c.try_cast("long"), F.lit(0))).otherwise(
        F.lit(0).cast("long")
    )


def sentiment_label(voted_up="voted_up") -> Column:
    """'positive' for flag 1, 'negative' for flag 0, NULL for every other value."""
    v = _col(voted_up)
    return F.when(v == 1, F.lit("positive")).when(v == 0, F.lit("negative"))


def is_clean(
    playtime="author_playtime_at_review", voted_up="voted_up", appid="appid"
) -> Column:
    """The shared validity rule of the playtime and per-game jobs.

    Playtime at review known and non-negative, flag known and below 2 (so -1 passes),
    game id known. Each comparison is guarded by its NULL check, so the result is
    never NULL; it is a plain conjunction, so as a filter every part reaches the scan.
    """
    p, v, a = _col(playtime), _col(voted_up), _col(appid)
    return p.isNotNull() & (p >= 0) & v.isNotNull() & (v < 2) & a.isNotNull()


def rejection_reason(
    playtime="author_playtime_at_review", voted_up="voted_up", appid="appid"
) -> Column:
    """The first validity check a row fails, or NULL when it passes all of them."""
    p, v, a = _col(playtime), _col(voted_up), _col(appid)
    return (
        F.when(p.isNull(), F.lit("null_playtime"))
        .when(p < 0, F.lit("negative_playtime"))
        .when(v.isNull() | (v >= 2), F.lit("bad_vote"))
        .when(a.isNull(), F.lit("null_appid"))
    )


SECONDS_PER_DAY = 86400


def utc_day(epoch_seconds) -> Column:
    """UTC calendar date of an epoch-seconds column, whatever the session time zone.

    Integer arithmetic on the epoch (days since 1970-01-01), so no time-zone
    conversion is involved.
    """
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_week_start(epoch_seconds) -> Column:
    """Monday of the UTC ISO week holding an epoch-seconds column (1970-01-01 was a Thursday)."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))
