"""Raw review export records: typed scans, validation, quarantine and profiling.

Input is a record table ``(file_name, line_no, line)`` - one row per CSV record as
the exporter wrote it (a record may contain line feeds, and a record cut short
never runs into the next). Working per record, rather than re-splitting the raw
bytes, keeps every file splittable and confines damage to the record it is in.
All parsing is JVM-side (see :mod:`reviewscope.functions.records`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.columns import coerce_numeric
from reviewscope.functions.records import field_is_valid, record_tokens, split_record, strip_record, typed_field
from reviewscope.operators.profile import finish_profile
from reviewscope.schema import REVIEW_FIELDS

N_FIELDS = len(REVIEW_FIELDS)
VOTED_UP_POSITION = 15

# Per-file byte size, physical lines and records of the files the records make up.
FILE_INVENTORY_SQL = """
SELECT file_name, CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes,
       CAST(sum(length(line) - length(replace(line, chr(10), '')) + 1) AS BIGINT) AS line_count,
       count(*) AS record_count
FROM export_lines GROUP BY file_name
"""


def parse_records(records: DataFrame, line: str = "line") -> DataFrame:
    """Add the split of each record: ``_values`` (unquoted fields), ``_n_fields``,
    ``_bad_quote``, ``_blank`` and ``_header``.

    The record is tokenized once into a column; the values, field count and quote
    check all read that column.
    """
    tokenized = records.select("*", record_tokens(strip_record(line)).alias("_tokens"))
    rf = split_record(line, F.col("_tokens"))
    return tokenized.select(
        *records.columns,
        rf.values.alias("_values"),
        rf.n_fields.alias("_n_fields"),
        rf.bad_quote.alias("_bad_quote"),
        rf.is_blank.alias("_blank"),
        rf.is_header.alias("_header"),
    )


def data_records(records: DataFrame, line: str = "line") -> DataFrame:
    """Parsed records without blank and header records."""
    return parse_records(records, line).filter(~F.col("_blank") & ~F.col("_header"))


def _field(i: int) -> Column:
    return F.try_element_at(F.col("_values"), F.lit(i))


def typed_columns() -> list[Column]:
    """The 24 review columns from ``_values`` by position (missing or ill-formed -> NULL)."""
    return [typed_field(_field(i + 1), t.simpleString()).alias(n) for i, (n, t) in enumerate(REVIEW_FIELDS)]


def _reason(numbers_ok: Column) -> Column:
    return (
        F.when(F.col("_bad_quote"), F.lit("unbalanced_quote"))
        .when(F.col("_n_fields") != F.lit(N_FIELDS), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )


def reject_reason() -> Column:
    """First failing check of a parsed record, or NULL when it is valid."""
    numbers_ok = F.lit(True)
    for i, (_, t) in enumerate(REVIEW_FIELDS):
        if t.simpleString() != "string":
            numbers_ok = numbers_ok & field_is_valid(_field(i + 1), t.simpleString())
    return _reason(numbers_ok)


def scan_records_typed(records: DataFrame, keep_position: bool = False) -> DataFrame:
    """Every non-blank, non-header record typed by position with the 24-column schema.

    Missing fields are NULL, extra fields are ignored, empty fields and numbers that
    do not fit their type are NULL; text keeps its exact content.
    """
    extra = [F.col("file_name"), F.col("line_no")] if keep_position else []
    return data_records(records).select(*typed_columns(), *extra)


def classify_records(records: DataFrame, *keep: str) -> DataFrame:
    """Data records with their typed columns, ``keep`` and ``reason`` (NULL for valid records).

    Each field is converted once; a numeric field is bad when its text is non-empty
    and the conversion gave NULL, so the validity check reuses the conversion.
    """
    texts = data_records(records).select(
        "file_name", "line_no", *keep, "line", "_bad_quote", "_n_fields",
        *[_field(i + 1).alias(f"_text{i}") for i in range(N_FIELDS)],
    )
    typed = texts.select(
        "*", *[typed_field(F.col(f"_text{i}"), t.simpleString()).alias(n) for i, (n, t) in enumerate(REVIEW_FIELDS)]
    )
    numbers_ok = F.lit(True)
    for i, (n, t) in enumerate(REVIEW_FIELDS):
        if t.simpleString() != "string":
            text = F.col(f"_text{i}")
            numbers_ok = numbers_ok & (text.isNull() | (text == F.lit("")) | F.col(n).isNotNull())
    return typed.select(
        *[n for n, _ in REVIEW_FIELDS], "file_name", "line_no", *keep, "line", _reason(numbers_ok).alias("reason")
    )


def valid_records(classified: DataFrame) -> DataFrame:
    """Valid records as typed review rows plus file_name and line_no."""
    return classified.filter(F.col("reason").isNull()).drop("line", "reason")


def rejected_records(classified: DataFrame) -> DataFrame:
    """Records the ingest sets aside: (file_name, line_no, line, reason)."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def audit_vote_values(records: DataFrame, k: int = 25) -> DataFrame:
    """Most frequent raw texts of the flag field, junk and blanks (NULL) included.

    The field is kept as text exactly (spaces too); the top ``k`` by count, ties by
    value ascending with NULL first.
    """
    v = _field(VOTED_UP_POSITION)
    return (
        data_records(records)
        .select(F.when(v != F.lit(""), v).alias("voted_up"))
        .groupBy("voted_up")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy(F.desc("review_count"), F.col("voted_up").asc_nulls_first())
        .limit(k)
    )


def export_profile(records: DataFrame) -> DataFrame:
    """Profile raw records the way a text tool would: by field position, on text.

    Malformed records stay; missing fields are empty. Author is the 4th field (text),
    lifetime and two-week minutes the 7th and 8th (an optional minus and ASCII digits,
    else 0), language the 11th (empty is NULL). One row per language plus a total row.
    """
    parsed = data_records(records).select(
        F.when(F.coalesce(_field(4), F.lit("")) != F.lit(""), _field(4)).alias("author"),
        coerce_numeric(F.coalesce(_field(7), F.lit(""))).alias("total"),
        coerce_numeric(F.coalesce(_field(8), F.lit(""))).alias("recent"),
        F.when(F.coalesce(_field(11), F.lit("")) != F.lit(""), _field(11)).alias("language"),
    )
    return finish_profile(
        parsed.rollup("language").agg(
            F.grouping("language").alias("_g"),
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("author").alias("unique_authors"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total_minutes"),
            F.coalesce(F.sum("recent"), F.lit(0)).cast("long").alias("recent_minutes"),
        )
    )


def export_file_inventory(records: DataFrame) -> DataFrame:
    """Byte size, physical line count and record count of each export file.

    A file is its records in order, each followed by a line feed, in UTF-8; a record
    holding line feeds spans several physical lines. Computed from the records
    without reassembling any file.
    """
    line = F.col("line")
    return records.groupBy("file_name").agg(
        F.sum(F.octet_length(line) + F.lit(1)).cast("long").alias("size_bytes"),
        F.sum(F.length(line) - F.length(F.regexp_replace(line, "\n", "")) + F.lit(1)).cast("long").alias("line_count"),
        F.count(F.lit(1)).alias("record_count"),
    )


# Records identical to the record just before them in the same file, counted per file.
REPEATED_EXPORT_RECORDS_SQL = """
SELECT cur.file_name, count(*) AS repeated_records
FROM export_lines cur JOIN export_lines prev
  ON prev.file_name = cur.file_name AND prev.line_no = cur.line_no - 1 AND prev.line = cur.line
GROUP BY cur.file_name
"""


def repeated_export_records(records: DataFrame) -> DataFrame:
    """Per export file, records that repeat the record right before them (the exporter
    writing a record twice in a row).

    An equi-join of the records with themselves shifted by one line, on (file, line
    number): both sides shuffle by file and line, so a large file spreads over many
    tasks instead of being ordered whole in one.
    """
    cur = records.select("file_name", "line_no", "line")
    prev = records.select(
        F.col("file_name").alias("_f"), (F.col("line_no") + 1).alias("_n"), F.col("line").alias("_prev")
    )
    joined = cur.join(prev, (cur["file_name"] == prev["_f"]) & (cur["line_no"] == prev["_n"]), "inner")
    return (
        joined.filter(F.col("line") == F.col("_prev"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("repeated_records"))
    )
