"""Text rules: white-space stripping, title case, missing-value words.

All rules are built from Spark's JVM string functions so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around a label: every Unicode space separator (Z), the
# ASCII controls tab, line feed, vertical tab, form feed, carriage return, the
# file/group/record/unit separators U+001C..U+001F and next-line U+0085. This is
# the set Python's str.strip() removes.
SPACE_CLASS = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]"

_STRIP_PATTERN = rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$"

# Cell texts the spreadsheet reader treats as missing (exact match).
READER_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "1.#IND",
    "1.#QNAN",
    "-1.#IND",
    "-1.#QNAN",
)

# Words the database loader stores as NULL once stripped and lower-cased
# ('nan', 'nat', 'none' and the empty string).
_SCRUB_PATTERN = rf"^{SPACE_CLASS}*(?i:nan|nat|none)?{SPACE_CLASS}*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and no-break spaces."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest.

    Spark's initcap starts a word only after a space, so a space is inserted after
    every non-letter, initcap runs, and the inserted spaces are removed again.
    """
    spaced = F.regexp_replace(_col(c), r"([^\p{L}])", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"([^\p{L}]) ", "$1")


def standard_label(c: Column | str) -> Column:
    """Stripped, title-cased label; the text 'nan' in any case becomes null."""
    label = title_case(strip_space(c))
    return F.when(label != F.lit("Nan"), label)


def reader_null(c: Column | str) -> Column:
    """Null for a cell whose exact text is a reader missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*READER_TOKENS), c)


def scrub_text(c: Column | str) -> Column:
    """Load scrub for text: null when the stripped, lower-cased value is nan, nat, none or empty.

    Other values are kept exactly, untrimmed.
    """
    c = _col(c)
    return F.when(~c.rlike(_SCRUB_PATTERN), c)
