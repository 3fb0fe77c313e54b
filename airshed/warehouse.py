"""Warehouse storage: versioned Parquet tables and a date-partitioned fact table.

Parquet has no MERGE, so every keyed write computes the new table and commits
it as a new version directory; readers take the newest committed version, and
a reader never sees a half-written table. The fact table and the reading
quarantine are partitioned by date instead; a merge replaces only the
partitions a batch changes. A run log records,
per measurement load, the staged batch and how far the load got, so an
interrupted load is finished by the next one.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.operators.latest import last_per_key
from airshed.schemas import FACT_PARTITIONS, FACT_STORED, WAREHOUSE
from airshed.session import ensure_utc

FACTS = "fact_air_quality_measurement"
FACT_KEY_SK = ["station_sk", "parameter", "measurement_timestamp"]
FACT_ORDER = ["landed_at", "landed_sensor_pos", "landed_page", "landed_pos"]

READING_QUARANTINE = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("landed_date", T.DateType()),
])
QUARANTINE_KEY = ["sensor_id", "fetched_at", "page", "pos"]

#: The columns that each partitioned table is stored by.
PARTITIONED = {
    FACTS: FACT_PARTITIONS,
    "quarantine_readings": ["landed_date"],
    "summary_daily": FACT_PARTITIONS,
    "counted_readings": ["landed_date"],
    "sensor_days": ["landed_date"],
}


class Warehouse:
    """The warehouse tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = ensure_utc(spark)
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -------------------------------------------------------------- file system
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(path)))

    def _touch(self, path: str) -> None:
        self._fs.create(self._Path(path), True).close()

    def drop_own(self, path: str) -> None:
        """Delete an intermediate table that the calling job has itself written."""
        self._fs.delete(self._Path(path), True)

    def _next(self, folder: str, prefix: str) -> int:
        """One past the largest number of ``folder``'s children that start with ``prefix``."""
        return 1 + max((int(c[len(prefix):]) for c in self._children(folder)
                        if c.startswith(prefix) and c[len(prefix):].isdigit()), default=0)

    # -------------------------------------------------------------- versioned tables
    def _versions(self, name: str) -> list[str]:
        base = f"{self.root}/{name}"
        return [v for v in self._children(base)
                if v.startswith("v") and self._exists(f"{base}/{v}/_SUCCESS")]

    def has(self, name: str) -> bool:
        return bool(self._versions(name)) or self._exists(f"{self.root}/{name}/_SUCCESS")

    def empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Newest committed version, or an empty table of the declared schema.

        A table without a declared schema is read with the schema it was written with.
        """
        schema = schema or WAREHOUSE.get(name)
        versions = self._versions(name)
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"{self.root}/{name} has no committed version")
            return self.empty(schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/{name}/{versions[-1]}")

    def write(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
        """Commit ``df`` as the next version of ``name`` and return the committed table.

        The new version is written before it becomes visible, so a table may be
        rewritten from its own current version.
        """
        schema = schema or WAREHOUSE.get(name) or df.schema
        # A write that stopped leaves a folder without a commit; its number isn't used again.
        nxt = self._next(f"{self.root}/{name}", "v")
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out.write.mode("errorifexists").parquet(f"{self.root}/{name}/v{nxt:06d}")
        return self.read(name, schema)

    # -------------------------------------------------------------- partitioned tables
    def read_partitioned(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{name}"
        if not any(c[0] not in "._" for c in self._children(path)):
            return self.empty(schema)
        return self.spark.read.schema(schema).parquet(path)

    def create_partitioned(self, name: str) -> None:
        """An empty partitioned table is a folder without partitions."""
        self._fs.mkdirs(self._Path(f"{self.root}/{name}"))

    def _touched(self, rows: DataFrame, partitions: Sequence[str]) -> list[str]:
        """The partition folders that ``rows`` belong to: days, at most times the pollutants."""
        name = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog \
            .ExternalCatalogUtils.getPartitionPathString
        return ["/".join(name(c, str(v)) for c, v in zip(partitions, row))
                for row in rows.select(*partitions).distinct().collect()]

    def _read_in(self, name: str, schema: T.StructType, touched: Sequence[str]) -> DataFrame:
        """The rows of some partitions; the files of others aren't even listed."""
        base = f"{self.root}/{name}"
        stored = [f"{base}/{leaf}" for leaf in touched if self._exists(f"{base}/{leaf}")]
        if not stored:
            return self.empty(schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*stored)

    def _leaves(self, path: str, depth: int, inside: str = "") -> list[str]:
        """The partition folders ``depth`` levels below ``path``, relative to it."""
        if not depth:
            return [inside.lstrip("/")]
        return [leaf for c in self._children(path + inside) if "=" in c
                for leaf in self._leaves(path, depth - 1, f"{inside}/{c}")]

    def _move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._Path(target).getParent())
        if not self._fs.rename(self._Path(source), self._Path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def _apply_merges(self, name: str, partitions: Sequence[str]) -> None:
        """Put merged partitions in place of those they replace, which move beside the table.

        Nothing is written twice or deleted, and a replacement that stopped half-way goes on
        where it stopped.
        """
        base = f"{self.root}/_merges/{name}"
        for merge in self._children(base):
            data, done = f"{base}/{merge}/data", f"{base}/{merge}/_applied"
            if not self._exists(f"{data}/_SUCCESS") or self._exists(done):
                continue
            for leaf in self._leaves(data, len(partitions)):
                target = f"{self.root}/{name}/{leaf}"
                if self._exists(target):
                    self._move(target, f"{base}/{merge}/replaced/{leaf}")
                self._move(f"{data}/{leaf}", target)
            self._touch(done)

    def finish_merges(self) -> None:
        """Complete partition replacements that stopped half-way, so that readers see no gap."""
        for name in self._children(f"{self.root}/_merges"):
            self._apply_merges(name, PARTITIONED[name])

    def merge_partitioned(self, name: str, schema: T.StructType, new: DataFrame,
                          key: Sequence[str], order: Sequence[str], unique: bool = False) -> bool:
        """Merge new and changed rows into their partitions; returns whether there were any.

        The partitions' rows are re-read, united with ``new`` and reduced to one row per key,
        the greatest in ``order``, so merging the same rows again changes nothing. Where
        ``new`` has ``unique`` keys and no partition is stored yet, its rows are written as they are.
        """
        partitions = PARTITIONED[name]
        self._apply_merges(name, partitions)
        changed = self._touched(new, partitions)
        if not changed:
            return False
        columns = schema.fieldNames()
        merged = new.select(*columns)
        if not unique or any(self._exists(f"{self.root}/{name}/{leaf}") for leaf in changed):
            both = self._read_in(name, schema, changed).select(*columns).unionByName(merged)
            merged = last_per_key(both, list(key), list(order)).select(*columns)
        base = f"{self.root}/_merges/{name}"
        self._write_partitions(merged, f"{base}/m{self._next(base, 'm'):06d}/data", partitions)
        self._apply_merges(name, partitions)
        return True

    def add_partitioned(self, name: str, schema: T.StructType, batch: DataFrame,
                        key: Sequence[str]) -> None:
        """Append the rows whose key isn't stored; rows of one key are copies.

        No partition is rewritten. An append that stopped half-way is completed by a repeat.
        """
        partitions = PARTITIONED[name]
        touched = self._touched(batch, partitions)
        if touched:
            stored = self._read_in(name, schema, touched).select(*key)
            new = batch.select(*schema.fieldNames()).dropDuplicates(list(key)).join(
                stored, list(key), "left_anti")
            self._write_partitions(new.select(*schema.fieldNames()), f"{self.root}/{name}", partitions)

    @staticmethod
    def _write_partitions(rows: DataFrame, path: str, partitions: Sequence[str]) -> None:
        """Few files per partition, but several tasks for one that holds much of the rows."""
        (rows.hint("rebalance", *partitions).write.mode("append").partitionBy(*partitions)
         .parquet(path))

    def read_facts(self) -> DataFrame:
        """Stored facts, with their partition column and landing order."""
        return self.read_partitioned(FACTS, FACT_STORED)

    def read_touched(self, name: str, schema: T.StructType, batch: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``batch`` touches."""
        return self._read_in(name, schema, self._touched(batch, PARTITIONED[name]))

    def read_touched_facts(self, batch: DataFrame) -> DataFrame:
        return self.read_touched(FACTS, FACT_STORED, batch)

    def merge_facts(self, new: DataFrame) -> bool:
        """Merge facts, of which ``new`` has one for each key."""
        return self.merge_partitioned(FACTS, FACT_STORED, new, FACT_KEY_SK, FACT_ORDER, unique=True)

    def quarantine_readings(self, rejects: DataFrame) -> None:
        """Add rejected readings not yet held."""
        self.add_partitioned("quarantine_readings", READING_QUARANTINE,
                             rejects.withColumn("landed_date", F.to_date("fetched_at")), QUARANTINE_KEY)

    def merge_load(self, rejects: DataFrame, new: DataFrame) -> None:
        """Store a load's rejects and its new facts, two tables that don't wait for each other."""
        with ThreadPoolExecutor(2) as pool:
            for step in [pool.submit(self.quarantine_readings, rejects), pool.submit(self.merge_facts, new)]:
                step.result()

    def read_quarantine(self) -> DataFrame:
        return self.read_partitioned("quarantine_readings", READING_QUARANTINE)

    # -------------------------------------------------------------- run log
    def runs(self) -> list[str]:
        return [r for r in self._children(f"{self.root}/_runs") if r.startswith("run")]

    def new_run(self) -> str:
        runs = self.runs()
        nxt = int(runs[-1][3:]) + 1 if runs else 1
        return f"run{nxt:06d}"

    def new_fetch(self) -> str:
        """An unused folder for the responses of one fetch."""
        base = f"{self.root}/_fetches"
        return f"{base}/fetch{self._next(base, 'fetch'):06d}"

    def run_path(self, run: str, part: str = "") -> str:
        return f"{self.root}/_runs/{run}" + (f"/{part}" if part else "")

    def has_part(self, run: str, part: str) -> bool:
        return self._exists(f"{self.run_path(run, part)}/_SUCCESS")

    def read_part(self, run: str, part: str) -> DataFrame:
        return self.spark.read.parquet(self.run_path(run, part))

    def store_part(self, run: str, part: str, rows: DataFrame) -> DataFrame:
        """Write a table that belongs to one run and read it back."""
        rows.write.parquet(self.run_path(run, part))
        return self.spark.read.schema(rows.schema).parquet(self.run_path(run, part))

    def mark(self, run: str, step: str) -> None:
        self._touch(self.run_path(run, f"_{step}"))

    def marked(self, run: str, step: str) -> bool:
        return self._exists(self.run_path(run, f"_{step}"))

    def unfinished_runs(self) -> list[str]:
        """Runs that staged a batch but did not write their watermarks."""
        return [r for r in self.runs() if self.marked(r, "staged") and not self.marked(r, "done")]
