"""Keyed writes on tables without MERGE: each is a pure ``(target, source) -> table``.

The result is then written as a new version of the table by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.latest import first_per_key


def _on(keys):
    return list(keys)


def insert_conflicts(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys an append of ``source`` would repeat: 'exists' in the target, else 'repeated'."""
    key = _on(key)
    exists = (source.select(*key).distinct()
              .join(target.select(*key).distinct(), key, "left_semi")
              .withColumn("reason", F.lit("exists")))
    repeated = (source.groupBy(*key).count().where("count > 1").drop("count")
                .join(exists.select(*key), key, "left_anti")
                .withColumn("reason", F.lit("repeated")))
    return exists.unionByName(repeated)


def append_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target plus source; call only once ``insert_conflicts`` found nothing."""
    return target.unionByName(source.select(*target.columns))


def update_matched(target: DataFrame, source: DataFrame, key: Sequence[str],
                   update: Sequence[str]) -> DataFrame:
    """Overwrite ``update`` columns of matching target rows, nulls included; never insert.

    Listed columns missing from the source are left alone.
    """
    key = _on(key)
    update = [c for c in update if c in source.columns and c not in key]
    src = source.select(*key, *[F.col(c).alias(f"_s_{c}") for c in update],
                        F.lit(True).alias("_matched"))
    out = target.join(src, key, "left")
    cols = [F.when(F.col("_matched"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
            if c in update else F.col(c) for c in target.columns]
    return out.select(*cols)


def upsert_actions(target: DataFrame, source: DataFrame, key: Sequence[str],
                   update: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` with an ``_action`` per row.

    'insert' for keys only in the source, 'update' for keys in both (the
    ``update`` columns take the source's values, even null; others keep the
    target's), 'keep' for keys only in the target.
    """
    key = _on(key)
    cols = [c for c in target.columns if c not in key]
    t = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(*key, *[F.col(c).alias(f"_s_{c}") for c in cols if c in source.columns],
                      F.lit(True).alias("_in_s"))
    j = t.join(s, key, "full_outer")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()

    def pick(c):
        if c not in source.columns:
            return F.col(f"_t_{c}")
        if c in update:
            return F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        return F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}"))

    action = F.when(~in_t, "insert").when(in_s, "update").otherwise("keep")
    return j.select(*key, *[pick(c).alias(c) for c in cols], action.alias("_action"))


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str],
           update: Sequence[str]) -> DataFrame:
    """Insert new keys; on conflict overwrite only ``update`` columns, even with null."""
    return upsert_actions(target, source, key, update).drop("_action").select(*target.columns)


def insert_if_absent(target: DataFrame, source: DataFrame, key: Sequence[str],
                     order: Sequence[tuple[str, bool]] | None = None) -> DataFrame:
    """Target unchanged plus the first source row (in ``order``) of each new key."""
    key = _on(key)
    src = first_per_key(source, key, order) if order else source.dropDuplicates(key)
    new = src.join(target.select(*key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))
