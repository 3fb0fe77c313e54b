"""Alerts for sensors that stop delivering, from the stream of landed readings.

What is kept of a sensor are its stretches of regular delivery. Stretches that come close to
each other merge, in whatever order and batches their readings arrive, so the state grows
with the silences and not with the readings, and a batch that is run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.plans import measurements as M
from airshed.sources.landed import Landing
from airshed.streaming.loads import _merge_each
from airshed.warehouse import Warehouse

STRETCHES = T.StructType([
    T.StructField("sensor_id", T.LongType()), T.StructField("first", T.TimestampType()),
    T.StructField("last", T.TimestampType())])
CLOCK = T.StructType([T.StructField("clock", T.TimestampType())])
#: ``raised_at`` is what the clock showed when a silence was first noticed.
SILENCES = T.StructType([
    T.StructField("sensor_id", T.LongType()), T.StructField("silent_since", T.TimestampType()),
    T.StructField("resumed_at", T.TimestampType()), T.StructField("raised_at", T.TimestampType())])


def merged_stretches(stretches: DataFrame, hours: int) -> DataFrame:
    """Join stretches of one sensor that are no more than ``hours`` apart."""
    order = Window.partitionBy("sensor_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first") > reached + F.expr(f"INTERVAL {int(hours)} HOURS"), F.lit(True))
    numbered = stretches.withColumn("new", new.cast("int")).withColumn("number", F.sum("new").over(order))
    return numbered.groupBy("sensor_id", "number").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def silences(stretches: DataFrame, clock: DataFrame, hours: int) -> DataFrame:
    """The time between stretches, and after the last one once ``hours`` have passed."""
    resumed = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("first"))
    now = F.lit(clock.first().clock).cast("timestamp")
    return stretches.select("sensor_id", F.col("last").alias("silent_since"), resumed.alias("resumed_at")).where(
        F.coalesce("resumed_at", now) > F.col("silent_since") + F.expr(f"INTERVAL {int(hours)} HOURS")
    ).withColumn("now", now)


def stream_silences(landing: Landing, wh: Warehouse, hours: int = 24,
                    files_per_batch: int | None = None) -> DataFrame:
    """Follow the stream to its end; every silence of more than ``hours`` so far.

    A sensor delivers whenever a reading of it lands that passes the checks. The clock is the
    latest landing of any reading, so sensors that send nothing more raise alerts too. Each
    silence keeps the ``raised_at`` of its first alert, also after a restart.
    """
    def landed(batch: DataFrame) -> DataFrame:
        return M.with_checks(batch).groupBy("sensor_id", "fetched_at").agg(
            F.bool_or(F.col("reason").isNull()).alias("delivered"))

    def merge(batch: DataFrame) -> None:
        clock = wh.write("landing_clock", wh.read("landing_clock", CLOCK).unionByName(
            batch.select(F.col("fetched_at").alias("clock"))).agg(F.max("clock").alias("clock")), CLOCK)
        at = F.col("fetched_at")
        new = batch.where("delivered").select("sensor_id", at.alias("first"), at.alias("last"))
        known = wh.write("delivery_stretches", merged_stretches(
            wh.read("delivery_stretches", STRETCHES).unionByName(new), hours), STRETCHES)
        raised = wh.read("silences", SILENCES).select("sensor_id", "silent_since", "raised_at")
        wh.write("silences", silences(known, clock, hours).join(raised, ["sensor_id", "silent_since"], "left")
                 .withColumn("raised_at", F.coalesce("raised_at", "now")), SILENCES)

    _merge_each(landing, landed, merge, f"{wh.root}/_checkpoints/silences", files_per_batch)
    return wh.read("silences", SILENCES).drop("raised_at")
