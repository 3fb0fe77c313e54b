"""Shared steps of the corpus jobs: stored tables, batches by size, picked samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.session import new_run_dir

#: Bytes of text that one vectorised step works on.
STEP_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Later steps then depend on a written table: a lost executor repeats no
    earlier step, and two readers see the same rows.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The two columns a text operator reads; a null text counts as empty."""
    return docs.select(docs[key].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about STEP_BYTES of ``column``, one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + (n or 0) > STEP_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n or 0
        if start < len(sizes):
            yield batch.slice(start)


def mapped(df: DataFrame, step: Callable[[pa.RecordBatch], dict], schema: str,
           column: str = "text") -> DataFrame:
    """Apply ``step`` to slices of bounded size; it returns the output columns by name."""
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, column):
            out = step(batch)
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, pa.Array) else pa.array(x) for x in map(out.get, names)],
                names)

    return df.mapInArrow(run, schema)


def remainder(key: Column, n: int) -> Column:
    """crc32 of a key's text modulo ``n``, the rule that sets rows aside for tests."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % n, F.lit(0))


def summed(df: DataFrame, own: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Add up the ``size`` numbers that ``own`` makes of each task's rows.

    Tasks add up most of them for each other, so few arrays reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([own(batches).astype(float).tobytes()], pa.binary())], ["part"])

    parts = df.mapInArrow(run, "part binary").rdd.map(lambda row: np.frombuffer(row[0]))
    return parts.treeAggregate(np.zeros(size), np.add, np.add)


def label_counts(df: DataFrame, label: str) -> dict:
    """The number of rows of each value of ``label``."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def picked(df: DataFrame, label: str, per_label: int, counts: dict | None = None) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of doc_id and text.

    Only labels and counts reach the driver; a label's share of rows is chosen
    where the rows are.
    """
    share = F.lit(0.0)
    for value, n in (label_counts(df, label) if counts is None else counts).items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_label / n)).otherwise(share)
    key = [c for c in ("doc_id", "text") if c in df.columns]
    return df.where(F.pmod(F.xxhash64(*key, F.lit(7)), F.lit(1 << 20)) < share * (1 << 20))
