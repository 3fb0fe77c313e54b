"""Structured Streaming over landed readings.

The landing folder is read as a file stream with the declared reading schema.
Fact loads run per micro-batch through ``foreachBatch``: each batch is merged
by landing order, so replaying a batch after a restart, or splitting the input
into other batches, gives the same tables. The stream's checkpoint is its
cursor: a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.plans import jobs as J
from airshed.plans import measurements as M
from airshed.plans import reports as R
from airshed.schemas import LANDED
from airshed.sources.landed import Landing
from airshed.warehouse import Warehouse


def reading_stream(landing: Landing, files_per_batch: int | None = None) -> DataFrame:
    """The landed readings as a stream, ``files_per_batch`` files a micro-batch."""
    reader = landing.spark.readStream.schema(LANDED["measurement_records"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = landing.path("measurement_records")
    if landing.is_folder(path):
        return reader.parquet(path)
    # A single landed file: stream its folder, restricted to that file name.
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(stream_writer, checkpoint: str) -> None:
    q = (stream_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_facts(landing: Landing, wh: Warehouse, on_batch=None,
                 files_per_batch: int | None = None) -> None:
    """Load every landed reading into the fact table, batch by batch.

    No reading is skipped as late: the checkpoint, not the watermark, says
    what was loaded. Watermarks still advance after each batch's facts, and
    rejected readings go to the quarantine. ``on_batch(run)`` runs after each
    batch (for views kept current by the stream).
    """
    def load(batch: DataFrame, epoch: int) -> None:
        run = J.load_measurements(landing.with_tables(measurement_records=batch), wh,
                                  skip_late=False)
        if on_batch is not None:
            on_batch(run)

    _run(reading_stream(landing, files_per_batch).writeStream.foreachBatch(load),
         f"{wh.root}/_checkpoints/facts")


EXCEED_DAYS = "stream_pm25_exceedance_day"


def exceedance_updater(wh: Warehouse, threshold=25, parameter="pm25"):
    """Keeps (locality, country, pollutant, unit, day) exceedance rows current.

    Exceedance on a day depends only on that day's facts, so after each batch
    only the days it touched are recomputed from the fact table, and their
    rows replace the stored ones; a corrected reading at or below the
    threshold removes its day.
    """
    def update(run) -> None:
        days = [r[0] for r in run.staged.where(F.col("parameter") == parameter)
                .select("measurement_date").distinct().collect()]
        if not days:
            return
        facts = wh.read_facts().where((F.col("parameter") == parameter)
                                      & F.col("measurement_date").isin(days))
        over = facts.where(F.col("value") > F.lit(threshold))
        fresh = (R.snowflake_join(over, wh.read("dim_station"), wh.read("dim_locality"))
                 .select(F.col("locality_name").alias("locality"),
                         F.col("country_name").alias("country"), "parameter", "unit",
                         F.col("measurement_date").alias("day")).distinct())
        old = wh.read(EXCEED_DAYS) if wh.has(EXCEED_DAYS) else None
        kept = old.where(~F.col("day").isin(days)) if old is not None else None
        wh.write(EXCEED_DAYS, fresh if kept is None else kept.unionByName(fresh), fresh.schema)
    return update


def exceedance_report(days: DataFrame) -> DataFrame:
    """The exceedance-day report from its day rows."""
    return days.groupBy(*R.GROUP).agg(
        F.array_join(F.array_sort(F.collect_list(F.date_format("day", "yyyy-MM-dd"))), ", ")
        .alias("exceedance_days"), F.count("*").alias("day_count"))


def _merge_each(landing: Landing, prepare, merge, checkpoint: str,
                files_per_batch: int | None) -> None:
    """Merge what ``prepare`` makes of each micro-batch, which is computed once.

    Copies of a reading share its landing day, so merging into partitions by landing day
    drops them in whatever batch they arrive, and the stream itself keeps no state.
    """
    def run(batch: DataFrame, epoch: int) -> None:
        ready = prepare(batch).persist()
        merge(ready)
        ready.unpersist()

    _run(reading_stream(landing, files_per_batch).writeStream.foreachBatch(run), checkpoint)


def stream_quarantine(landing: Landing, wh: Warehouse, files_per_batch: int | None = None
                      ) -> DataFrame:
    """Quarantine rejected readings, each once, as they land."""
    _merge_each(landing, M.measurement_rejects, wh.quarantine_readings,
                f"{wh.root}/_checkpoints/quarantine", files_per_batch)
    return wh.read_quarantine().drop("landed_date")


COUNTED = T.StructType([
    T.StructField("sensor_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()), T.StructField("pos", T.IntegerType()),
    T.StructField("instant", T.TimestampType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("landed_date", T.DateType()),
])
SENSOR_DAYS = T.StructType([
    T.StructField("sensor_id", T.LongType()), T.StructField("valid", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("latest", T.TimestampType()),
    T.StructField("landed_date", T.DateType()),
])


def stream_sensor_high_water(landing: Landing, wh: Warehouse,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per sensor: valid and rejected distinct rows and the latest valid instant.

    A batch counts only its own landing days anew. Their counts never shrink, so of two
    rows of one sensor and day the greater is the current one.
    """
    def counted(batch: DataFrame) -> DataFrame:
        accepted = F.col("reason").isNull()
        return M.with_checks(batch).select(
            *M.READING_POSITION, F.when(accepted, F.col("measurement_timestamp")).alias("instant"),
            accepted.alias("accepted"), F.to_date("fetched_at").alias("landed_date"))

    def merge(batch: DataFrame) -> None:
        wh.add_partitioned("counted_readings", COUNTED, batch, M.READING_POSITION)
        days = wh.read_touched("counted_readings", COUNTED, batch).groupBy(
            "sensor_id", "landed_date").agg(
            F.count_if("accepted").alias("valid"), F.count_if(~F.col("accepted")).alias("rejected"),
            F.max("instant").alias("latest"))
        wh.merge_partitioned("sensor_days", SENSOR_DAYS, days, ["sensor_id", "landed_date"],
                             ["valid", "rejected"])

    _merge_each(landing, counted, merge, f"{wh.root}/_checkpoints/sensor_high_water",
                files_per_batch)
    return wh.read_partitioned("sensor_days", SENSOR_DAYS).groupBy("sensor_id").agg(
        F.sum("valid").alias("valid"), F.sum("rejected").alias("rejected"),
        F.max("latest").alias("latest"))
