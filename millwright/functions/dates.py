"""Lenient date parsing for raw date texts written in mixed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, matched in any case.
_MON = "(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"

# Accepted layouts in priority order: whole-text shape and the Spark datetime
# pattern that reads it. Years have four digits, months and days one or two, and
# month comes before day in the slash layout.
DATE_LAYOUTS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}\z", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}\z", "M/d/yyyy"),
    (rf"^\d{{1,2}}-{_MON}-\d{{4}}\z", "d-MMM-yyyy"),
    (r"^\d{4}/\d{1,2}/\d{1,2}\z", "yyyy/M/d"),
    (rf"^{_MON} \d{{1,2}}, \d{{4}}\z", "MMM d, yyyy"),
)

# year-month-day followed by a valid hour:minute:second; the time is dropped.
DATETIME_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_date(c: Column | str) -> Column:
    """Calendar date of a raw text, or null when no layout reads it as a real day.

    Each layout is tried only when the whole text has its shape, so the formatter
    never sees junk; the formatter then rejects impossible days such as 30 Feb.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for shape, pattern in DATE_LAYOUTS:
        parsed = F.try_to_date(c, pattern)
        expr = F.when(c.rlike(shape), parsed) if expr is None else expr.when(c.rlike(shape), parsed)
    date_part = F.substring_index(c, " ", 1)
    return expr.when(c.rlike(DATETIME_SHAPE), F.try_to_date(date_part, "yyyy-M-d"))
