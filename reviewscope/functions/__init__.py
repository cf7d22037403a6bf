"""Column expressions used across the operators (all JVM-side, no Python UDFs)."""

from reviewscope.functions.columns import (
    coerce_numeric,
    is_clean,
    minutes_to_hours,
    rejection_reason,
    sentiment_label,
    text_length,
)
from reviewscope.functions.records import (
    RecordFields,
    split_record,
)

__all__ = [
    "RecordFields",
    "coerce_numeric",
    "is_clean",
    "minutes_to_hours",
    "rejection_reason",
    "sentiment_label",
    "split_record",
    "text_length",
]
