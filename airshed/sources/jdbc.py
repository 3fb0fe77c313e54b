"""Copying warehouse tables to and from a relational database over JDBC.

Reads are split into ``partitions`` range queries on a numeric column (for
example a surrogate key), so executors read in parallel; appends write one
connection per partition. The database's driver jar must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, partition_column: str,
               partitions: int, properties: dict | None = None,
               bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on ``partition_column``.

    Without ``bounds``, the column's minimum and maximum are queried first.
    """
    props = dict(properties or {})
    if bounds is None:
        probe = (spark.read.format("jdbc").option("url", url)
                 .option("query", f"SELECT MIN({partition_column}) AS lo, "
                                  f"MAX({partition_column}) AS hi FROM {table}")
                 .options(**props).load().first())
        bounds = (probe["lo"] or 0, probe["hi"] or 0)
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1] + 1))
            .option("numPartitions", str(partitions)).options(**props).load())


def append_table(df: DataFrame, url: str, table: str, partitions: int,
                 properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append ``df`` to ``table`` with ``partitions`` parallel connections."""
    (df.repartition(partitions).write.format("jdbc").option("url", url)
     .option("dbtable", table).option("batchsize", str(batch_size))
     .options(**dict(properties or {})).mode("append").save())


def copy_out(tables: dict[str, DataFrame], url: str, partitions: int,
             properties: dict | None = None) -> None:
    """Append each named warehouse table to the database."""
    for name, df in tables.items():
        append_table(df, url, name, partitions, properties)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, to check a copy."""
    parts = [df.agg(F.count("*").alias("rows")).withColumn("table_name", F.lit(name))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows")
