"""Header normalization: raw column names to stored upper snake case names."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.functions.text import strip_space

_NOT_NAME_CHAR = re.compile(r"[^A-Z0-9_]")
_EDGE_SPACE = re.compile(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$")


class HeaderCollision(ValueError):
    """Two raw headers map to one stored name, or a header maps to an empty name."""


def normalize_name(raw: str) -> str:
    """Strip, upper-case, each space to '_', then delete everything outside A-Z, 0-9 and '_'.

    Punctuation is deleted rather than replaced, so 'WO-ID' gives 'WOID', and runs
    of spaces are kept: 'a  b' gives 'A__B'.
    """
    name = _EDGE_SPACE.sub("", raw).upper().replace(" ", "_")
    return _NOT_NAME_CHAR.sub("", name)


def header_map(columns: list[str], skip: tuple[str, ...] = ()) -> dict[str, str]:
    """Map each raw name to its stored name, raising on an empty name or a collision."""
    mapping: dict[str, str] = {}
    seen: dict[str, str] = {}
    for raw in columns:
        if raw in skip:
            continue
        name = normalize_name(raw)
        if not name:
            raise HeaderCollision(f"header {raw!r} normalizes to an empty name")
        if name in seen:
            raise HeaderCollision(f"headers {seen[name]!r} and {raw!r} both normalize to {name!r}")
        seen[name] = raw
        mapping[raw] = name
    return mapping


def normalized_name_column(c: Column | str) -> Column:
    """The same rule as normalize_name, as a Spark column expression."""
    c = F.col(c) if isinstance(c, str) else c
    upper = F.upper(strip_space(c))
    return F.regexp_replace(F.translate(upper, " ", "_"), "[^A-Z0-9_]", "")


def header_report(names: DataFrame) -> DataFrame:
    """Add COLUMN_NAME to rows of (TABLE_NAME, RAW_NAME, ORDINAL), failing the job on a collision.

    The check is part of the plan: a window counts raw names per stored name and
    raise_error stops the job before any row is returned.
    """
    by_name = Window.partitionBy("TABLE_NAME", "COLUMN_NAME")
    named = names.withColumn("COLUMN_NAME", normalized_name_column("RAW_NAME"))
    bad = (F.count(F.lit(1)).over(by_name) > 1) | (F.col("COLUMN_NAME") == "")
    checked = F.when(
        bad,
        F.raise_error(F.concat(F.lit("header collision or empty name in "), F.col("TABLE_NAME"), F.lit(": "), F.col("RAW_NAME"))),
    ).otherwise(F.col("COLUMN_NAME"))
    return named.select(
        "TABLE_NAME", "RAW_NAME", F.col("ORDINAL").cast("int").alias("ORDINAL"), checked.cast("string").alias("COLUMN_NAME")
    )
