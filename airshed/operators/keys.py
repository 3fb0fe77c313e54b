"""Stable integer surrogate keys for dimension rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Buckets in which new keys are numbered side by side.
BUCKETS = 256


def assign_surrogate_keys(existing: DataFrame, rows: DataFrame, natural_key: Sequence[str],
                          sk_col: str) -> DataFrame:
    """Attach ``sk_col`` to ``rows``: stored keys stay, new natural keys are numbered.

    New keys continue after the largest stored key, and existing keys never change.
    They are hashed into buckets, numbered within their bucket in natural-key order,
    and moved past the keys of the buckets before, so no task numbers them all and
    reruns give the same numbers.
    """
    natural_key = list(natural_key)
    stored = existing.select(*natural_key, sk_col)
    # The largest stored key, as a scalar subquery evaluated inside the same plan.
    top = F.coalesce(existing.agg(F.max(sk_col)).scalar(), F.lit(0))
    fresh = rows.select(*natural_key).distinct().join(stored, natural_key, "left_anti")
    fresh = fresh.withColumn("_bucket", F.pmod(F.xxhash64(*natural_key), F.lit(BUCKETS)))
    # At most one row per bucket: the number of new keys in the buckets before it.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = fresh.groupBy("_bucket").agg(F.count("*").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key))
    numbered = fresh.withColumn("_within", within).join(offsets, "_bucket").withColumn(
        sk_col, (top + F.col("_before") + F.col("_within")).cast("int"))
    keys = stored.unionByName(numbered.select(*stored.columns))
    return rows.join(keys, natural_key, "left")
