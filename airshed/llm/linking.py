"""Bucketed similarity search: units of work, and connected components of its links.

Items meet in buckets. A bucket of any size is dealt out as pairs of blocks, so
that no task holds more than two blocks and every pair of a bucket's items is
compared in exactly one unit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.llm.tables import stored

#: Items of one block.
BLOCK = 512
#: Parts into which a node's links are dealt before their minimum is taken.
SALTS = 64


def units(members: DataFrame, block: int = BLOCK, merge_equal: bool = False, most: int | None = None) -> DataFrame:
    """Deal ``node, bucket`` out as ``node, bucket, i, j, own``; ``own`` is the node's block.

    With ``most``, members also have a ``size``, and a block's sizes add up to about ``most`` at most.
    Buckets of one item are dropped. With ``merge_equal``, buckets that hold the same items
    are worked on once.
    """
    # Sums and extremes of hashes tell memberships apart without gathering them.
    code = F.xxhash64("node")
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.shiftright(code, 24)).alias("sum"), F.min(code).alias("least"),
        F.max(F.xxhash64("node", F.lit(1))).alias("most"),
        (F.sum("size") / most if most else F.lit(0)).alias("filled")).where("n > 1")
    if merge_equal:
        sizes = sizes.groupBy("n", "sum", "least", "most").agg(F.min("bucket").alias("bucket"), F.max("filled").alias("filled"))
    sizes = stored(sizes.select("bucket", F.ceil(F.greatest(F.col("n") / block, "filled")).cast("int").alias("blocks")), "buckets")
    own = F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).cast("int")
    return (members.join(sizes, "bucket").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own"))


def per_unit(rows: DataFrame, compare: Callable[[dict[str, list]], list[tuple]], schema: str) -> DataFrame:
    """Call ``compare`` with the rows of each unit; its tuples are the rows of the result.

    Units stream through a task in order, so that thousands of small ones cost little.
    """
    key = ["bucket", "i", "j"]
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def done(until: int) -> list[tuple]:
            """Work on the held rows before ``until``, which ends a unit."""
            out, keys = [], np.array([held[k] for k in key], np.int64).T[:until]
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), until]
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a > 1:
                    out += compare({c: v[a:b] for c, v in held.items()})
            return out

        def table(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), target)],
                                                 schema=target)

        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns):
                held.setdefault(name, []).extend(column.to_pylist())
            last, n = tuple(held[k][-1] for k in key), len(held["i"])
            until = n
            while until and tuple(held[k][until - 1] for k in key) == last:
                until -= 1
            if until:
                yield from table(done(until))
                held = {c: v[until:] for c, v in held.items()}
        if held:
            yield from table(done(len(held["i"])))

    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, schema)


def forest(links: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest row that each row is connected to."""
    root = np.arange(len(links))
    while True:
        near = np.where(links, root[None], len(links)).min(axis=1, initial=len(links))
        new = np.minimum(root, near)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _with_least(edges: DataFrame) -> DataFrame:
    """Add to directed edges ``u, v`` the smallest v of each u, as ``m``.

    Each u's edges are dealt into SALTS parts; only one row of each part meets the
    others, so a node with any number of links stays spread over tasks.
    """
    salted = edges.withColumn("s", F.pmod(F.xxhash64("v"), F.lit(SALTS)))
    least = (salted.groupBy("u", "s").agg(F.min("v").alias("part"))
             .select("u", "s", F.min("part").over(Window.partitionBy("u")).alias("m")))
    return salted.join(least, ["u", "s"]).select("u", "v", "m")


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``a, b`` links to the smallest node of its component: ``node, root``.

    Alternating large-star and small-star steps (Kiveris and others, 2014) until
    every node links to its root alone; each step's links are a written table.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .distinct(), "links")
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_least(both).where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")))
        small = _with_least(large.distinct())
        now = stored(small.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                  F.col("m").alias("v")).distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("u", "v"), 24))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state


def with_components(rows: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` and ``kept`` to ``rows``, which name their ``node`` and ``key``.

    A component's id is the smallest key of its rows. Null keys give way to others; a
    component of null keys alone has a null id, and its rows are kept.
    """
    roots = components(edges)
    own = rows.groupBy("node").agg(F.min(key).alias("least"))
    rooted = own.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = stored(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "roots")
    named = stored(rooted.select("node", "root").join(least, "root").select("node", "component_id"), "components")
    return (rows.join(named, "node")
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull())))
