"""Sensors: unwrap station detail lists and keep those of monitored pollutants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.latest import last_per_key


def sensor_explode(details: DataFrame) -> DataFrame:
    """One row per listed sensor entry, with its 0-based position in the list."""
    return (details.select("station_id", "fetched_at",
                           F.posexplode("sensors").alias("idx", "entry"))
            .select("station_id", "fetched_at", F.col("idx").cast("int").alias("idx"),
                    F.col("entry.id").alias("sensor_id"),
                    F.col("entry.parameter.id").alias("parameter_id"),
                    F.col("entry.parameter.name").alias("parameter_name"),
                    F.col("entry.parameter.units").alias("units")))


def monitored_sensors(details: DataFrame, config: DataFrame) -> DataFrame:
    """Sensors measuring a configured pollutant, one row per (station, sensor).

    The entry from the latest landing, last in its list, wins. ``sensor_pos``
    is its list position, which breaks ties between readings of two sensors of
    one pollutant. ``config`` holds one row per configured pollutant.
    """
    entries = sensor_explode(details).where(
        F.col("sensor_id").isNotNull() & (F.col("sensor_id") != 0)
        & F.col("parameter_id").isNotNull())
    kept = entries.join(
        config.select("parameter_id", "parameter_name", "unit"),
        "parameter_id").drop(entries["parameter_name"])
    win = last_per_key(kept, ["station_id", "sensor_id"], ["fetched_at", "idx"])
    return win.select(
        "station_id", "sensor_id", "parameter_id", "parameter_name", "unit",
        F.col("units").alias("sensor_unit"),
        (F.col("units").isNull() | (F.col("units") != F.col("unit"))).alias("unit_mismatch"),
        F.col("idx").alias("sensor_pos"))
