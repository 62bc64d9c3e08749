"""Hashes that tell whole rows apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> dict[str, Column]:
    """Two 64-bit hashes of all columns by name; rows are equal, nulls included, where both are."""
    # A hash skips nulls, so it also covers which columns are null.
    values = [v for n in columns for v in (F.col(n), F.col(n).isNull())]
    return {"__seen": F.xxhash64(*values), "__also": F.xxhash64(F.lit(1), *values)}
