"""Evaluate an expensive per-value rule once per distinct value instead of once per row.

Label and date columns hold few distinct texts (a vocabulary times its casing
variants, a calendar times its layouts), but the rules that clean them are
regex-heavy. A dictionary of distinct values is built with a partial
aggregation, the rule runs on the dictionary, and the result is joined back by
value. A column takes part only after its texts have been counted and found
under a bound, as the dictionary is broadcast; for other columns the rule runs
per row, which is exact too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DICTIONARY_ENTRIES = 200_000


class Resolver:
    """Per-row evaluation of the label and date rules (also the choice for streams)."""

    def __init__(self, label_rule: Callable[[Column], Column], date_rule: Callable[[Column], Column]):
        self.label_rule = label_rule
        self.date_rule = date_rule

    def prepare(self, df: DataFrame, label_columns: Sequence[str], date_columns: Sequence[str]) -> DataFrame:
        return df

    def label(self, name: str) -> Column:
        return self.label_rule(F.col(name))

    def date(self, name: str) -> Column:
        return self.date_rule(F.col(name))


class DictionaryResolver(Resolver):
    """Looks rule results up in broadcast dictionaries of distinct values, when small enough."""

    def __init__(self, label_rule, date_rule, max_entries: int = MAX_DICTIONARY_ENTRIES):
        super().__init__(label_rule, date_rule)
        self.max_entries = max_entries
        self.looked_up: dict[tuple[str, str], str] = {}

    def prepare(self, df: DataFrame, label_columns: Sequence[str], date_columns: Sequence[str]) -> DataFrame:
        """Join rule results for every label and date column, from one dictionary of distinct texts."""
        uses = [("label", c) for c in label_columns] + [("date", c) for c in date_columns]
        if not uses:
            return df
        # Columns are sized one by one, so that one with many texts does not take the others' lookup away.
        every = [F.struct(F.lit(c).alias("c"), F.col(c).alias("k")) for _, c in uses]
        sizes = dict(df.select(F.explode(F.array(*every)).alias("e")).select("e.*").where(F.col("k").isNotNull())
                     .groupBy("c", "k").agg(F.lit(1)).groupBy("c").count().collect())
        uses = [(kind, c) for kind, c in uses if sizes.get(c, 0) <= self.max_entries]
        if not uses:
            return df
        entries = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("k")) for kind, c in uses])
        # The rules read a value that exists only after the count, so no filter on their results can move them, with their
        # cost per row, below the aggregation.
        keys = (df.select(F.explode(entries).alias("e")).select("e.*").where(F.col("k").isNotNull())
                .groupBy("kind", "k").agg(F.count(F.lit(1)).alias("n")).withColumn("text", F.when(F.col("n") > 0, F.col("k"))))
        # The same holds for the kind: label and date lookups then share one pass over the rows.
        table = F.broadcast(keys.select(
            F.when(F.col("n") > 0, F.col("kind")).alias("kind"), "k",
            F.when(F.col("kind") == "label", self.label_rule(F.col("text"))).alias("label"),
            F.when(F.col("kind") == "date", self.date_rule(F.col("text"))).alias("date"),
        ))
        # Every lookup joins the very same broadcast dictionary (only aliased), so Spark
        # builds and ships it once and reuses the exchange for each column.
        for i, (kind, c) in enumerate(uses):
            left, right, v = f"__in{i}", f"__dict{i}", f"__{kind}_{c}"
            on = (F.col(f"{left}.{c}") == F.col(f"{right}.k")) & (F.col(f"{right}.kind") == F.lit(kind))
            df = df.alias(left).join(table.alias(right), on, "left").select(f"{left}.*", F.col(f"{right}.{kind}").alias(v))
            self.looked_up[(kind, c)] = v
        return df

    def label(self, name: str) -> Column:
        hit = self.looked_up.get(("label", name))
        return F.col(hit) if hit else super().label(name)

    def date(self, name: str) -> Column:
        hit = self.looked_up.get(("date", name))
        return F.col(hit) if hit else super().date(name)
