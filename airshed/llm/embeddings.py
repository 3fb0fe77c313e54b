"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected to eight dimensions in several random ways and decoded
to the E8 lattice. Vectors whose cells agree in one table meet, each probing the
neighbouring cell too; their cosines are then computed in double precision. The more
vectors there are, the more lattice points make up a cell's key, so that each vector
meets about as many others at any number of them.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.linking import forest, per_unit, units, with_components
from airshed.llm.shingles import mix
from airshed.llm.tables import mapped, stored

COSINE = 0.95
#: By size of a lattice cell for unit vectors: how often two vectors at a cosine of 0.95, which
#: are 0.32 apart, share one of their two cells, and how often any two do. Measured on random vectors.
RATES = {0.35: (0.265, 9.2e-5), 0.45: (0.435, 5.6e-4), 0.6: (0.615, 3.9e-3), 0.75: (0.725, 1.8e-2)}
#: Share of the vectors at a cosine of 0.95 that may never meet.
MISSED = 3e-4
#: Other vectors that one meets by chance, at most.
MET = 100


@dataclass(frozen=True)
class Grid:
    """``tables`` keys, each of ``points`` lattice points with cells of size ``cell``."""
    points: int
    cell: float
    tables: int

    @classmethod
    def of(cls, n: int) -> Grid:
        """The grid with the fewest keys at which ``n`` vectors meet few others; all grids find as many links."""
        choices = []
        for cell, (near, any_two) in RATES.items():
            for points in (1, 2, 3):
                tables = math.ceil(math.log(MISSED) / math.log1p(-near ** points))
                met = n * any_two ** points * tables
                choices.append((max(met, MET), tables * 2 ** points, cls(points, cell, tables)))
        return min(choices, key=lambda c: c[:2])[2]


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates have an even sum (the lattice D8)."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def lattice_cells(x: np.ndarray) -> np.ndarray:
    """Two E8 points per row, in half units: the nearest of each of the lattice's two halves.

    One of them is the row's own cell, the other the neighbour that it probes.
    """
    return np.stack([2 * _nearest_even(x), 2 * _nearest_even(x - 0.5) + 1], axis=1).astype(np.int32)


def cell_keys(vectors: np.ndarray, grid: Grid) -> np.ndarray:
    """The keys of each unit vector: for every table, one for each choice of its two cells at each point."""
    width, keys = vectors.shape[1], []
    for t in range(grid.tables):
        table = np.full((len(vectors), 1), t, np.int64)
        for k in range(grid.points):
            rng = np.random.default_rng([t, k])
            axes = np.linalg.qr(rng.standard_normal((max(width, 8), 8)))[0][:width]
            points = lattice_cells(vectors @ axes * np.sqrt(width / 8) / grid.cell)
            odd = rng.integers(1, 2**62, 8, dtype=np.int64) * 2 + 1
            both = mix((points * odd).sum(axis=2).view(np.uint64))
            table = mix(table.view(np.uint64)[:, :, None] * np.uint64(31) + both[:, None]).reshape(len(vectors), -1).view(np.int64)
        keys.append(table)
    return np.concatenate(keys, axis=1)


def _unit(vector: list | None) -> np.ndarray | None:
    """The vector at length one; None if it has no direction."""
    if not vector or None in vector:
        return None
    x = np.array(vector, float)
    top = np.abs(x).max()
    return x / top / np.linalg.norm(x / top) if np.isfinite(top) and top > 0 else None


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, grid: Grid | None = None) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    Vectors are linked from ``cosine`` on. A vector that is null, zero or holds null or non-finite
    components, and one whose length no other has, links with nothing. Each row is
    a vector, repeated ids included. ``grid`` is chosen by the number of vectors.
    """
    grid = grid or Grid.of(vectors.count())
    base = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    kind = base.schema["vec_id"].dataType.simpleString()

    def hashed(batch):
        units_ = [_unit(v) for v in batch.column("embedding").to_pylist()]
        out = {"vec_id": batch.column("vec_id"), "node": [None] * len(units_), "unit": [None] * len(units_),
               "cells": [None] * len(units_)}
        for width in {len(u) for u in units_ if u is not None}:
            rows = [i for i, u in enumerate(units_) if u is not None and len(u) == width]
            for i, cells in zip(rows, cell_keys(np.array([units_[i] for i in rows]), grid)):
                out["unit"][i] = units_[i].tobytes()
                out["node"][i] = hashlib.blake2b(out["unit"][i], digest_size=16).digest()
                out["cells"][i] = cells + width
        return out | {"node": pa.array(out["node"], pa.binary()), "unit": pa.array(out["unit"], pa.binary()),
                      "cells": pa.array(out["cells"], pa.list_(pa.int64()))}

    rows = stored(mapped(base.withColumn("size", F.lit("")), hashed,
                         f"vec_id {kind}, node binary, unit binary, cells array<long>", "size"), "cells")
    # Equal vectors are one node that counts as often as it occurs.
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct("unit", "cells")).alias("first"), F.count("*").alias("copies"))
        .select("node", "first.*", "copies"), "nodes")
    work = units(nodes.select("node", F.explode(F.array_distinct("cells")).alias("bucket")))

    def compare(rows: dict[str, list]) -> list[tuple]:
        """Each node's links in this unit, and one link to its part of the unit's components."""
        x = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows["unit"]), -1)
        near = x @ x.T >= cosine
        np.fill_diagonal(near, False)
        if rows["i"][0] != rows["j"][0]:
            own = np.array(rows["own"])
            near &= own[:, None] != own[None]
        if not near.any():
            return []
        # Two vectors may meet in many buckets; the smallest common one counts them.
        cells, (a, b) = np.array(rows["cells"]), np.nonzero(near)
        for start in range(0, len(a), 1 << 14):
            p, q = a[start:start + (1 << 14)], b[start:start + (1 << 14)]
            least = np.full(len(p), np.iinfo(np.int64).max)
            for m in range(cells.shape[1]):
                same = cells[p, m] == cells[q, m]
                least[same] = np.minimum(least[same], cells[p[same], m])
            other = least != rows["bucket"][0]
            near[p[other], q[other]] = False
        root, links = forest(near), near @ np.array(rows["copies"])
        return [(rows["node"][k], rows["node"][root[k]], int(links[k])) for k in np.flatnonzero(links)]

    found = stored(per_unit(work.join(nodes, "node"), compare, "a binary, b binary, links long"), "linked")
    counted = stored(nodes.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
                     .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "counts")
    whole = with_components(rows.where("node is not null").select("vec_id", "node"), found.select("a", "b"), "vec_id")
    return (whole.join(counted, "node").select("vec_id", "n_links", "component_id", "kept")
            .unionByName(rows.where("node is null").select(
                "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                F.lit(True).alias("kept"))))
