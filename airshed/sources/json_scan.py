"""Raw service responses: ``{"results": [record, ...]}`` documents, one per line.

Documents are read with a declared nested schema (never inferred), and the
``results`` array is unwrapped with its 0-based position so payload order is
kept. A document without ``results``, or with a null one, yields no records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def envelope(record: T.StructType, context: Sequence[T.StructField] = ()) -> T.StructType:
    """Schema of one landed document: request context fields plus ``results``."""
    return T.StructType([*context, T.StructField("results", T.ArrayType(record))])


def unwrap_results(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per result record with its position ``pos``; ``keep`` columns carried."""
    return (docs.select(*keep, F.posexplode("results").alias("pos", "record"))
            .select(*keep, F.col("pos").cast("int").alias("pos"), "record.*"))


def scan_results(spark: SparkSession, paths: str | Sequence[str], record: T.StructType,
                 context: Sequence[T.StructField] = ()) -> DataFrame:
    """Read JSON-lines response documents and unwrap their results, in payload order."""
    schema = envelope(record, context)
    docs = spark.read.schema(schema).option("mode", "PERMISSIVE").json(paths)
    return unwrap_results(docs, [f.name for f in context])


def parse_results(bodies: DataFrame, body_col: str, record: T.StructType,
                  keep: Sequence[str] = ()) -> DataFrame:
    """The same for response bodies held as text in a column (e.g. fetched pages)."""
    parsed = bodies.select(*keep, F.from_json(body_col, envelope(record)).alias("_doc"))
    return unwrap_results(parsed.select(*keep, "_doc.results"), keep)
