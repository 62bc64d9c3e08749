"""Column expressions shared by the cleaners, reports and dashboards."""

from millwright.functions.dates import parse_date
from millwright.functions.numbers import nan_to_null, ratio, round2
from millwright.functions.text import (
    READER_TOKENS,
    reader_null,
    scrub_text,
    standard_label,
    strip_space,
    title_case,
)

__all__ = [
    "READER_TOKENS",
    "nan_to_null",
    "parse_date",
    "ratio",
    "reader_null",
    "round2",
    "scrub_text",
    "standard_label",
    "strip_space",
    "title_case",
]
