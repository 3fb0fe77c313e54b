"""Load watermarks: one per station and monitored pollutant, in event time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.times import days_before, instant_lit

FIRST_LOAD_DAYS = 7


def per_parameter(stations: DataFrame, config: DataFrame) -> DataFrame:
    """Every station paired with every configured pollutant.

    The configuration holds one row per pollutant, so it is read once as a
    literal list and each station row is multiplied by it in place; no join.
    """
    params = config.select("parameter_id", "parameter_sk").orderBy("parameter_id").collect()
    if not params:
        return stations.withColumn("parameter_id", F.lit(None).cast("long")).withColumn(
            "parameter_sk", F.lit(None).cast("int")).where(F.lit(False))
    arr = F.array(*[F.struct(F.lit(p["parameter_id"]).cast("long").alias("parameter_id"),
                             F.lit(p["parameter_sk"]).cast("int").alias("parameter_sk"))
                    for p in params])
    return stations.select("*", F.explode(arr).alias("_p")).select(
        *stations.columns, "_p.parameter_id", "_p.parameter_sk")


def seed_watermarks(stations: DataFrame, config: DataFrame, existing: DataFrame) -> DataFrame:
    """Existing watermarks unchanged, plus a null one for each missing station and pollutant.

    ``stations`` has ``station_sk``; ``existing`` is keyed by ``station_sk`` and
    ``parameter_sk``.
    """
    pairs = per_parameter(stations.select("station_sk"), config).select(
        "station_sk", "parameter_sk")
    new = (pairs.join(existing.select("station_sk", "parameter_sk"),
                      ["station_sk", "parameter_sk"], "left_anti")
           .withColumn("last_updated_at", F.lit(None).cast("timestamp")))
    return existing.unionByName(new)


def batch_high_water(facts: DataFrame) -> DataFrame:
    """Latest instant and row count per station and pollutant among written facts."""
    return facts.groupBy("station_sk", "parameter_sk").agg(
        F.max("measurement_timestamp").alias("max_timestamp"), F.count("*").alias("rows"))


def advance_watermarks(watermarks: DataFrame, high_water: DataFrame) -> DataFrame:
    """Move each watermark to the batch's latest instant, never backwards.

    Missing high water (an empty batch) leaves a watermark unchanged.
    """
    hw = high_water.select("station_sk", "parameter_sk", F.col("max_timestamp").alias("_hw"))
    return (watermarks.join(hw, ["station_sk", "parameter_sk"], "left")
            .withColumn("last_updated_at", F.greatest("last_updated_at", "_hw"))
            .drop("_hw"))


def watermark_lookup(sensors: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Each monitored sensor's watermark; missing and null both mean first load.

    ``sensors`` has ``station_sk`` and ``parameter_sk``.
    """
    wm = watermarks.select("station_sk", "parameter_sk", "last_updated_at")
    return (sensors.join(wm, ["station_sk", "parameter_sk"], "left")
            .withColumn("first_load", F.col("last_updated_at").isNull()))


def fetch_windows(lookup: DataFrame, as_of: str | dt.datetime,
                  first_load_days: int = FIRST_LOAD_DAYS) -> DataFrame:
    """Each sensor's request range: from its watermark (however old), else N days back."""
    return (lookup.withColumn("range_start", F.coalesce(
                F.col("last_updated_at"), days_before(as_of, first_load_days)))
            .withColumn("range_end", instant_lit(as_of)))


def in_windows(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Readings inside their own sensor's [range_start, range_end], bounds included.

    An equi-join on the sensor with the range as residual condition: each
    reading meets exactly its own sensor's one window, so no pairs are formed.
    """
    w = windows.select("sensor_id", "station_id", "range_start", "range_end")
    r = readings.alias("r").join(
        w.alias("w"),
        (F.col("r.sensor_id") == F.col("w.sensor_id"))
        & (F.col("r.station_id") == F.col("w.station_id"))
        & F.col("r.measurement_timestamp").between(F.col("w.range_start"), F.col("w.range_end")))
    return r.select("r.*")
