"""Row constraints, unique keys and references, checked as set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the broken rules, in rule order; a null check passes, as in SQL."""
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name))
                                     for name, bad in rules]))


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]],
                   reasons_col: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with their reasons)."""
    tagged = df.withColumn(reasons_col, broken_rules(rules))
    ok = tagged.where(F.size(reasons_col) == 0).drop(reasons_col)
    bad = tagged.where(F.size(reasons_col) > 0)
    return ok, bad


def too_long(c: str, limit: int) -> Column:
    """More than ``limit`` characters (code points)."""
    return F.char_length(F.col(c)) > F.lit(limit)


def out_of_range(c: str, low: float, high: float) -> Column:
    return (F.col(c) < F.lit(low)) | (F.col(c) > F.lit(high))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Values of ``key`` held by more than one row; rows with a null part never count."""
    key = list(key)
    present = df.where(_all_not_null(key))
    return present.groupBy(*key).count().where("count > 1").withColumnRenamed("count", "n")


def _all_not_null(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    parents = parent.where(F.col(parent_key).isNotNull()).select(
        F.col(parent_key).alias(child_key)).distinct()
    return child.where(F.col(child_key).isNotNull()).join(parents, child_key, "left_anti")
