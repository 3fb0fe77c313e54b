"""One row per key, chosen by an explicit order, as a partial aggregation.

A window with ``row_number`` sorts every group; ``max_by`` over a struct of the
order columns is an aggregate with a map-side partial step instead, so a
key holding a third of all rows is reduced on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ascending(df: DataFrame, name: str, ascending: bool) -> Column:
    col = F.col(name)
    if ascending:
        return col
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(col)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                          T.DoubleType, T.DecimalType)):
        return -col.cast("decimal(38,0)") if isinstance(dtype, T.LongType) else -col
    raise TypeError(f"cannot order {name} of {dtype} descending in a struct")


def order_key(df: DataFrame, order: Sequence[tuple[str, bool]]) -> Column:
    """A struct whose natural ascending order is the requested order."""
    return F.struct(*[_ascending(df, n, asc).alias(f"_o{i}") for i, (n, asc) in enumerate(order)])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """The first row of each key in ``order`` (pairs of column and ascending flag).

    Null order values sort first. ``keep`` names the columns carried along
    (default: all but the keys).
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in keep]), order_key(df, order))
    return (df.groupBy(*keys).agg(picked.alias("_row"))
              .select(*keys, *[F.col("_row")[c].alias(c) for c in keep]))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 keep: Sequence[str] | None = None) -> DataFrame:
    """The row of each key that is greatest in the ascending columns ``order``."""
    return first_per_key(df, keys, [(c, False) for c in order], keep)
