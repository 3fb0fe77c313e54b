"""Daily summaries of the facts, refreshed only where a load changed something."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.plans.reports import exact_mean
from airshed.schemas import VALUE_TYPE
from airshed.warehouse import Warehouse

TABLE = "summary_daily"
KEY = ["station_sk", "parameter", "measurement_date"]
#: ``refresh`` is the number of the latest load behind a row; of a day's rows the latest counts.
SUMMARY = T.StructType([
    T.StructField("station_sk", T.IntegerType()), T.StructField("readings", T.LongType()),
    T.StructField("hours", T.IntegerType()), T.StructField("mean_value", T.DoubleType()),
    T.StructField("min_value", VALUE_TYPE), T.StructField("max_value", VALUE_TYPE),
    T.StructField("refresh", T.IntegerType()), T.StructField("parameter", T.StringType()),
    T.StructField("measurement_date", T.DateType()),
])


def summarise(facts: DataFrame) -> DataFrame:
    """Per station, pollutant and UTC day: count, hours with a reading, exact mean, extremes."""
    # One bit for each clock hour, so that the hours combine before the shuffle.
    hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(measurement_timestamp))")))
    return facts.groupBy(*KEY).agg(
        F.count("*").alias("readings"), hours.cast("int").alias("hours"),
        exact_mean().cast("double").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def refresh_summaries(wh: Warehouse) -> list[str]:
    """Summarise again the days in which loads since the last refresh added or changed facts.

    Returns those loads. One that stopped before its days were summarised is among them.
    """
    runs = [r for r in wh.runs() if wh.marked(r, "facts_written") and not wh.marked(r, "summarised")]
    if runs:
        staged = wh.spark.read.parquet(*[wh.run_path(r, "batch") for r in runs])
        days = staged.where("change <> 'unchanged'").select(*KEY).distinct()
        facts = wh.read_touched_facts(days).join(days, KEY, "left_semi")
        fresh = summarise(facts).withColumn("refresh", F.lit(int(runs[-1][3:])))
        wh.merge_partitioned(TABLE, SUMMARY, fresh, KEY, ["refresh"])
        for run in runs:
            wh.mark(run, "summarised")
    return runs


def stored_summaries(wh: Warehouse) -> DataFrame:
    return wh.read_partitioned(TABLE, SUMMARY)


# ------------------------------------------------------------------ percentiles

SKETCHES = "summary_percentiles"
#: Size of a sketch: ranks are off by about a thousandth, however many sketches are merged.
#: A day of hourly readings is held as it is.
SKETCH_SIZE = 2000


def store_sketches(wh: Warehouse) -> DataFrame:
    """One mergeable summary per station, pollutant and day of the stored facts."""
    return wh.write(SKETCHES, wh.read_facts().groupBy(*KEY).agg(
        F.count("*").alias("readings"),
        F.kll_sketch_agg_double(F.col("value").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch")))


def calendar_ranges(day: str = "measurement_date") -> Column:
    """The month and the year that hold a day, as an array of first and last days."""
    year, date = F.year(day), F.col(day)
    return F.array(
        F.struct(F.trunc(date, "month").alias("first_day"), F.last_day(date).alias("last_day")),
        F.struct(F.make_date(year, F.lit(1), F.lit(1)).alias("first_day"),
                 F.make_date(year, F.lit(12), F.lit(31)).alias("last_day")))


def listed_ranges(ranges: Sequence[tuple[str, str]], day: str = "measurement_date") -> Column:
    """Those of the given ranges, each a first and a last day, that hold a day."""
    every = F.array(*[F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day"))
                      for a, b in ranges])
    return F.filter(every, lambda r: F.col(day).between(r["first_day"], r["last_day"]))


def percentiles(sketches: DataFrame, places: DataFrame, ranges: Column) -> DataFrame:
    """Median and 95th percentile per locality, pollutant and range of days, from summaries alone.

    ``places`` names the locality and country of each ``station_sk``. Every fact counts once.
    """
    key = ["locality_name", "country_name", "parameter", "first_day", "last_day"]
    merged = (sketches.join(places.select("station_sk", "locality_name", "country_name"), "station_sk")
              .select("*", F.explode(ranges).alias("_range")).select("*", "_range.*")
              .groupBy(*key).agg(F.sum("readings").alias("readings"),
                                 F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_all")))
    return merged.select(
        F.col("locality_name").alias("locality"), F.col("country_name").alias("country"), *key[2:], "readings",
        *[F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias(name) for q, name in ((0.5, "p50"), (0.95, "p95"))])
