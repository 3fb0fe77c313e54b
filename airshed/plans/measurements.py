"""Readings: validate, flatten, skip late rows, and keep the last version per fact key.

Every distinct ``fetched_at`` is one load run. A reading is *late* when a valid
reading of the same station and pollutant landed in an earlier run with a later
instant: the incremental load has already moved its watermark past it. Among
the rest, the last landed reading of each (station, pollutant, instant) wins,
by landing time, then the sensor's position in the station's sensor list, then
page and position. All of it is set-based, so one batch may hold any number of
runs and the result equals applying them one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.numbers import with_number, with_round4
from airshed.functions.times import parse_instant, utc_date

READING_POSITION = ["sensor_id", "fetched_at", "page", "pos"]
#: Present once a reading's station and pollutant are stored in the warehouse.
SURROGATE_KEYS = ["station_sk", "parameter_sk"]
FACT_KEY = ["station_id", "parameter", "measurement_timestamp"]
LANDING_ORDER = ["landed_at", "landed_sensor_pos", "landed_page", "landed_pos"]


def with_checks(records: DataFrame) -> DataFrame:
    """Adds ``number``, ``value_dec``, ``measurement_timestamp`` and ``reason``.

    The first failing check names the reason: 'missing_value', 'bad_value'
    (not a finite decimal number), 'out_of_range' (beyond decimal(10,4) once
    rounded) or 'bad_time' (no ISO-8601 instant with seconds and an offset).
    """
    # Of the nested period only this text is read.
    records = records.withColumn("_utc", F.col("period.datetimeFrom.utc")).drop("period")
    staged = with_round4(with_number(records, "value", "number"), "number", "value_dec")
    staged = staged.withColumn("measurement_timestamp", parse_instant(F.col("_utc"))).drop("_utc")
    reason = (F.when(F.col("value").isNull(), "missing_value")
              .when(F.col("number").isNull(), "bad_value")
              .when(F.col("value_dec").isNull(), "out_of_range")
              .when(F.col("measurement_timestamp").isNull(), "bad_time"))
    checked = staged.withColumn("reason", reason)
    # Filters on the checks would be pushed below these projections with every
    # intermediate column substituted, copying the parsing into the predicate
    # many times. A generator's output cannot be pushed below, so the checks
    # are computed once per row and filtered afterwards.
    return checked.select(F.inline(F.array(F.struct(*checked.columns))))


def rejected(checked: DataFrame, *further: str) -> DataFrame:
    """The rejects among readings from ``with_checks``, one per landing position given."""
    return checked.where(F.col("reason").isNotNull()).select(
        *READING_POSITION, "value", "reason", *further)


def measurement_rejects(records: DataFrame) -> DataFrame:
    """Rejected readings with their reason, one per landing position given."""
    return rejected(with_checks(records))


def with_sensors(checked: DataFrame, sensors: DataFrame) -> DataFrame:
    """All rejects, and the valid readings of the given sensors: what a load keeps.

    Readings of the given sensors also get their station and configured pollutant.
    """
    return (checked.join(_sensor_columns(sensors), "sensor_id", "left")
            .where(F.col("reason").isNotNull() | F.col("station_id").isNotNull()))


def monitored_readings(records: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings of the given sensors, with their station and configured pollutant."""
    return records.join(_sensor_columns(sensors), "sensor_id")


def _sensor_columns(sensors: DataFrame) -> DataFrame:
    return sensors.select("sensor_id", "station_id", "parameter_id",
                          F.col("parameter_name").alias("parameter"), "unit", "sensor_pos",
                          *[c for c in SURROGATE_KEYS if c in sensors.columns])


def measurement_flatten(readings: DataFrame) -> DataFrame:
    """Valid readings as typed candidate facts (from ``monitored_readings``)."""
    return candidate_facts(with_checks(readings))


def candidate_facts(checked: DataFrame) -> DataFrame:
    """The same for monitored readings that are already checked."""
    return (checked.where(F.col("reason").isNull())
            .select(*READING_POSITION, "station_id", "parameter_id", "parameter", "unit",
                    "sensor_pos", "measurement_timestamp", F.col("value_dec").alias("value"),
                    *[c for c in SURROGATE_KEYS if c in checked.columns]))


def mark_late(valid: DataFrame, stored: DataFrame | None = None,
              series: Sequence[str] = ("station_id", "parameter_id")) -> DataFrame:
    """Adds ``watermark`` and ``late``: whether an earlier run loaded a later instant.

    The watermark is the greatest instant among valid readings of the same station and
    pollutant in earlier runs of this batch and, when given, the stored watermark
    (``last_updated_at``). Landing days are first reduced to one row each, and readings are
    compared within their landing day, so no ordered window sees all readings of a station.
    """
    day, ts = [*series, "_landed"], "measurement_timestamp"
    valid = valid.withColumn("_landed", F.to_date("fetched_at"))
    earlier = Window.partitionBy(*series).orderBy("_landed").rowsBetween(Window.unboundedPreceding, -1)
    days = (valid.groupBy(*day).agg(F.max(ts).alias("_latest"))
            .select(*day, F.max("_latest").over(earlier).alias("_before")))
    if stored is not None:
        days = (days.join(stored.select(*series, F.col("last_updated_at").alias("_stored")), list(series), "left")
                .withColumn("_before", F.greatest("_before", "_stored")).drop("_stored"))
    # Readings of one run share their landing time, and none of them is behind another.
    same_day = Window.partitionBy(*day).orderBy(F.unix_micros("fetched_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    marked = valid.join(days, day, "left").withColumn(
        "watermark", F.greatest("_before", F.max(ts).over(same_day))).drop("_landed", "_before")
    return marked.withColumn("late", F.coalesce(F.col(ts) < F.col("watermark"), F.lit(False)))


def _landing_order() -> Column:
    return F.struct(F.col("fetched_at").alias("landed_at"),
                    F.col("sensor_pos").alias("landed_sensor_pos"),
                    F.col("page").alias("landed_page"), F.col("pos").alias("landed_pos"))


def key_winners(kept: DataFrame, with_duplicates: bool = False) -> DataFrame:
    """The last landed reading per fact key, with its landing order and surrogate keys.

    Exact repeated rows share their landing order, so copies collapse. With
    ``with_duplicates``, ``duplicates`` counts the other distinct readings of
    the key. Readings that tie in landing order are ordered by sensor.
    """
    keys = [c for c in SURROGATE_KEYS if c in kept.columns]
    # Rows that agree in the first two are copies, so what follows them never decides.
    aggs = [F.max(F.struct(_landing_order().alias("o"), "sensor_id", "parameter_id", "unit", "value", *keys))
            .alias("_w")]
    if with_duplicates:
        reading = F.struct("sensor_id", "fetched_at", "page", "pos")
        aggs.append((F.count_distinct(reading) - 1).alias("duplicates"))
    win = kept.groupBy(*FACT_KEY).agg(*aggs)
    cols = [*FACT_KEY, F.col("_w.parameter_id").alias("parameter_id"),
            F.col("_w.value").alias("value"), F.col("_w.unit").alias("unit"),
            F.col("_w.sensor_id").alias("sensor_id"), *[F.col(f"_w.{c}").alias(c) for c in keys],
            *[F.col(f"_w.o.{c}").alias(c) for c in LANDING_ORDER]]
    if with_duplicates:
        cols.append("duplicates")
    return win.select(*cols)


def with_lag(marked: DataFrame) -> DataFrame:
    """Distinct late readings from ``mark_late``, with how far behind they are in seconds."""
    late = marked.where(F.col("late")).dropDuplicates([*READING_POSITION, "station_id"])
    return late.select(
        *READING_POSITION, "station_id", "measurement_timestamp", "watermark",
        (F.unix_seconds("watermark") - F.unix_seconds("measurement_timestamp")).alias("lag"))


def with_fact_date(facts: DataFrame) -> DataFrame:
    return facts.withColumn("measurement_date", utc_date("measurement_timestamp"))
