"""Landed service responses, read with declared nested schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.schemas import LANDED, LANDED_KEYS
from airshed.session import ensure_utc


class Landing:
    """The landed tables in one folder, one Parquet dataset per response kind.

    ``root`` holds ``country_catalog``, ``monitor_config``, ``location_records``,
    ``location_details``, ``measurement_records`` and ``report_scopes``, each
    as ``<name>.parquet``. Overrides replace a table with a DataFrame of the
    same schema, for example a slice of the landings or an extended
    configuration.
    """

    def __init__(self, spark: SparkSession, root: str, **overrides: DataFrame):
        self.spark = ensure_utc(spark)
        self.root = root.rstrip("/")
        self._overrides = dict(overrides)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def is_folder(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def state(self) -> int:
        """A number that changes when files of the landed tables come, go or change."""
        jvm, files = self.spark.sparkContext._jvm, []
        for name in LANDED:
            p = jvm.org.apache.hadoop.fs.Path(self.path(name))
            fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            found = fs.listFiles(p, True) if fs.exists(p) else None
            while found is not None and found.hasNext():
                f = found.next()
                files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        return hash(tuple(sorted(files)))

    def files(self, name: str) -> DataFrame | None:
        """The files of a landed table, or None if a DataFrame stands in for it."""
        if name in self._overrides:
            return None
        return (self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                .load(self.path(name)).select("path", "length", "modificationTime"))

    def from_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """The rows of a landed table that some of its files hold."""
        reader = self.spark.read.schema(LANDED[name])
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], LANDED[name])

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.schema(LANDED[name]).parquet(self.path(name))

    def distinct(self, name: str) -> DataFrame:
        """One row per landing position: repeated rows at a position are copies."""
        return self.table(name).dropDuplicates(LANDED_KEYS[name])

    def with_tables(self, **overrides: DataFrame) -> "Landing":
        merged = {**self._overrides, **overrides}
        return Landing(self.spark, self.root, **merged)

    def landed_before(self, cut, tables=("measurement_records",)) -> "Landing":
        """Only the rows of ``tables`` landed strictly before ``cut``."""
        from airshed.functions.times import instant_lit
        return self.with_tables(**{
            t: self.table(t).where(F.col("fetched_at") < instant_lit(cut)) for t in tables})

    def landed_from(self, cut, tables=("measurement_records",)) -> "Landing":
        """Only the rows of ``tables`` landed at or after ``cut``."""
        from airshed.functions.times import instant_lit
        return self.with_tables(**{
            t: self.table(t).where(F.col("fetched_at") >= instant_lit(cut)) for t in tables})

    country_catalog = property(lambda self: self.table("country_catalog"))
    monitor_config = property(lambda self: self.table("monitor_config"))
    location_records = property(lambda self: self.table("location_records"))
    location_details = property(lambda self: self.table("location_details"))
    measurement_records = property(lambda self: self.table("measurement_records"))
    report_scopes = property(lambda self: self.table("report_scopes"))
