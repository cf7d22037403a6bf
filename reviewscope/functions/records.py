"""Splitting raw CSV export records into fields, entirely with JVM expressions.

A record is one row of text (it may contain line feeds). Fields are separated by
commas. A field that opens with a double quote ends at the next single quote mark
(a doubled quote inside stands for one quote); a quoted field that is never closed
runs to the end of the record. A leading byte-order mark and one trailing carriage
return are not part of the record.

The split is one ``regexp_extract_all`` with a linear-time pattern (possessive
quantifiers, unrolled quote loop) followed by a ``transform`` over the tokens, so it
stays inside the JVM and needs no per-row Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field token, preceded by its comma (the record is given a leading comma so
# every token is non-empty): a closed quoted field plus any stray text up to the
# next comma, an unclosed quoted field running to the end, or an unquoted field.
_QUOTED_BODY = r'"[^"]*+(?:""[^"]*+)*+'
# A quoted token that closes properly: its closing quote is its last character.
CLOSED_QUOTED = r"(?s)\A" + _QUOTED_BODY + r'"\z'
FIELD_TOKEN = r"(?s),(" + _QUOTED_BODY + r'"[^,]*+|' + _QUOTED_BODY + r"\z|[^,]*+)"

HEADER_START = r'\A(?:recommendationid|"recommendationid")(?:,|\z)'

# Whole-field patterns (\A and \z, so a trailing line feed never slips through).
INT_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"

BOM = "﻿"


def strip_record(line) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return.

    Plain prefix/suffix tests and substrings (byte comparisons in the JVM), not regular
    expressions, since every record passes through here.
    """
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.when(c.startswith(BOM), c.substr(F.lit(2), F.length(c))).otherwise(c)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def _is_closed(tok: Column) -> Column:
    """A quoted token closes properly: its closing quote is its last character."""
    return tok.rlike(CLOSED_QUOTED)


def _unquote(tok: Column) -> Column:
    closed_inner = tok.substr(F.lit(2), F.length(tok) - 2)
    open_inner = tok.substr(F.lit(2), F.length(tok))
    inner = F.when(_is_closed(tok), closed_inner).otherwise(open_inner)
    return F.when(tok.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(tok)


@dataclass(frozen=True)
class RecordFields:
    """Column expressions describing one split record."""

    record: Column  # record text without BOM and trailing CR
    tokens: Column  # raw field tokens, quotes still on
    values: Column  # field values, unquoted; empty fields are ''
    n_fields: Column
    bad_quote: Column  # some quoted field lacks a closing quote followed by a comma or the end
    is_blank: Column
    is_header: Column

    def field(self, position: int) -> Column:
        """Field value at 1-based ``position``; NULL when the record is shorter."""
        return F.try_element_at(self.values, F.lit(position))


def record_tokens(rec: Column) -> Column:
    """Raw field tokens of a stripped record (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), rec), F.lit(FIELD_TOKEN), 1)


def split_record(line="line", tokens: Column | None = None) -> RecordFields:
    """Describe the fields of a raw export record held in column ``line``.

    ``tokens`` may name a column already holding :func:`record_tokens` of the
    record, so that callers can split each record once and derive the rest from it.
    """
    rec = strip_record(line)
    if tokens is None:
        tokens = record_tokens(rec)
    values = F.transform(tokens, _unquote)
    bad_quote = F.exists(tokens, lambda t: t.startswith('"') & ~_is_closed(t))
    is_blank = rec == F.lit("")
    # The first field is exactly "recommendationid", quoted or not; tested on the text
    # itself so that dropping headers needs no split.
    is_header = F.coalesce(rec.rlike(HEADER_START), F.lit(False))
    return RecordFields(rec, tokens, values, F.size(tokens), bad_quote, is_blank, is_header)


def typed_field(text: Column, dtype: str) -> Column:
    """Convert a field's text to ``dtype``; empty or ill-formed text gives NULL.

    Integers must be an optional minus and ASCII digits within the type's range;
    floats a plain decimal number with an optional exponent. Text stays as is.
    """
    if dtype == "string":
        return F.when(text != F.lit(""), text)
    if dtype in ("int", "bigint"):
        return F.when(text.rlike(INT_TEXT), text.try_cast("int" if dtype == "int" else "long"))
    if dtype in ("float", "double"):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
    raise ValueError(f"unsupported type {dtype}")


def field_is_valid(text: Column, dtype: str) -> Column:
    """True when ``text`` is empty or converts cleanly to ``dtype``."""
    if dtype == "string":
        return F.lit(True)
    return F.coalesce((text == F.lit("")) | typed_field(text, dtype).isNotNull(), F.lit(True))
