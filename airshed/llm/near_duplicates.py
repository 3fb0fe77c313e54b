"""Near-duplicate documents by fast similarity sketching, banding and exact comparison.

Texts whose sketches agree in a band meet in a bucket. Each bucket's word-shingle
sets are then compared in full, all pairs at once as a product of matrices.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm import shingles
from airshed.llm.linking import forest, per_unit, units, with_components
from airshed.llm.tables import mapped, stored, text_or_empty

#: Linked from this many hundredths of the union on.
SIMILARITY = 75
#: Shingles that one matrix product covers, and those of the texts in one block, about 6 MB.
COLUMNS, BLOCK_SHINGLES = 4096, 1 << 20


def shared_counts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many hashes each two of the sets have in common."""
    n = len(sizes)
    of = np.repeat(np.arange(n), sizes)
    values, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    # Hashes of one set alone add nothing.
    place = np.cumsum(times > 1) - 1
    used = times[column] > 1
    of, column = of[used], place[column[used]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int((times > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((n, min(COLUMNS, column[b - 1] - start + 1)), np.float32)
        part[of[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return shared


def links(texts: list[bytes], similarity: int = SIMILARITY) -> np.ndarray:
    """Which two of the texts are linked, by their full sets."""
    hashes, sizes = shingles.shingle_sets(texts)
    shared = shared_counts(hashes, sizes).astype(np.int64)
    union = sizes[:, None] + sizes[None] - shared
    return (100 * shared >= similarity * union) & (shared > 0)


def _with_key(docs: DataFrame) -> DataFrame:
    """Add ``row``, by which a text is found again: its id and a hash of it."""
    return text_or_empty(docs).withColumn(
        "row", F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")))


def _name(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, row, n_shingles, node, bands``; documents with equal sets have one node."""
    base = _with_key(docs)
    kind = base.schema["doc_id"].dataType.simpleString()

    def sketch(batch):
        hashes, sizes = shingles.shingle_sets([t.encode() for t in batch.column("text").to_pylist()])
        bands = shingles.bands(shingles.sketches(hashes, sizes))
        return {"doc_id": batch.column("doc_id"), "row": batch.column("row"), "n_shingles": sizes,
                "node": pa.array([_name(hashes[e - n:e]) for e, n in zip(np.cumsum(sizes), sizes)], pa.binary()),
                "bands": pa.array(list(bands), pa.list_(pa.int64()))}

    return mapped(base, sketch, f"doc_id {kind}, row string, n_shingles long, node binary, bands array<long>")


def verified(texts: DataFrame, similarity: int) -> DataFrame:
    """``a, b`` links that span each unit's connected sets; ``texts`` has one row per unit and node."""
    def compare(rows: dict[str, list]) -> list[tuple]:
        # A node's text may be there twice.
        found = dict(zip(rows["node"], rows["text"]))
        root = forest(links([t.encode() for t in found.values()], similarity))
        nodes = list(found)
        return [(node, nodes[k]) for node, k in zip(nodes, root) if nodes[k] != node]

    return per_unit(texts, compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their sets share ``similarity`` hundredths of their union or
    more; a component is what links connect, its id the smallest doc_id in it.
    Texts without words, null ones included, link with nothing. Rows that repeat a
    doc_id are documents of their own.
    """
    rows = stored(sketched(docs), "sketches")
    wordless = F.col("n_shingles") == 0
    classes = stored(rows.where(~wordless).groupBy("node").agg(
        F.min(F.struct("row", "bands", F.col("n_shingles").alias("size"))).alias("first"))
                     .select("node", "first.*"), "classes")
    work = units(classes.select("node", "size", F.explode("bands").alias("bucket")), merge_equal=True,
                 most=BLOCK_SHINGLES)
    # Each set that has work is read again once, from the row that stands for it.
    named = stored(work.join(classes.select("node", "row"), "node"), "units")
    texts = _with_key(docs).select("row", "text").join(named, "row").select("bucket", "i", "j", "node", "text")
    found = with_components(rows.where(~wordless).select("doc_id", "n_shingles", "node"),
                            verified(texts, similarity), "doc_id")
    return (found.select("doc_id", "n_shingles", "component_id", "kept")
            .unionByName(rows.where(wordless).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"),
                                                     F.lit(True).alias("kept"))))
