"""Readings as time series: regular hours, outages of whole networks, and changes of level.

A series is a station's readings of one pollutant. Its days or hours are put in order, never
all its readings at once, so a series may be of any length and frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.times import instant_lit, utc_date
from airshed.plans.reports import exact_mean
from airshed.schemas import VALUE_TYPE

SERIES = ["station_id", "parameter"]
HOUR, DAY = 3600, 86400
#: A week of hourly readings.
LEVEL_READINGS = 168


# ------------------------------------------------------------------ regular hours

def hourly(facts: DataFrame) -> DataFrame:
    """One row per series and UTC hour, from its first to its last reading.

    Hours with readings have their mean. The others lie on the straight line between the
    nearest measured hours; ``gap_hours`` is the length of the gap they belong to.
    """
    number = F.floor(F.unix_seconds("measurement_timestamp") / HOUR)
    measured = facts.groupBy(*SERIES, number.alias("number")).agg(exact_mean().cast("double").alias("mean"))
    order = Window.partitionBy(*SERIES).orderBy("number")
    following = measured.withColumns({"next": F.lead("number").over(order), "next_mean": F.lead("mean").over(order)})
    # Each measured hour also gives the unmeasured ones that follow it.
    span = F.coalesce(F.col("next") - F.col("number"), F.lit(1))
    steps = following.withColumn("span", span).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
    first = F.col("step") == 0
    between = F.col("mean") + (F.col("next_mean") - F.col("mean")) * F.col("step") / F.col("span")
    return steps.select(
        *SERIES, F.timestamp_seconds((F.col("number") + F.col("step")) * HOUR).alias("hour"),
        F.when(first, F.col("mean")).otherwise(between).alias("value"), first.alias("measured"),
        F.when(first, F.lit(0)).otherwise(F.col("span") - 1).cast("long").alias("gap_hours"))


# ------------------------------------------------------------------ outages

def network_outages(gaps: DataFrame, facts: DataFrame, stations: DataFrame, as_of) -> DataFrame:
    """Per provider, pollutant and UTC day: the most stations silent at once, and since when.

    ``gaps`` comes from ``history.reading_gaps``. A gap adds one where it starts and takes one
    away where it ends. These steps are summed by instant, then by day, so that each day
    knows how many were silent before it and adds up its own instants alone.
    """
    network = ["provider", "parameter"]
    providers = stations.select("station_id", F.col("provider_name").alias("provider"))

    def steps(at: Column, by: int) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("by"))

    ends = F.coalesce("gap_end", instant_lit(as_of))
    marks = (gaps.join(providers, "station_id")
             .select(*network, F.inline(F.array(steps(F.col("gap_start"), 1), steps(ends, -1))))
             .groupBy(*network, "at").agg(F.sum("by").alias("by"))
             .withColumn("day", utc_date("at")))
    days = marks.groupBy(*network, "day").agg(F.sum("by").alias("change"))
    by_day = Window.partitionBy(*network).orderBy("day")
    # Silent at the end of the day, and on all days until the next with a change.
    days = days.select(*network, "day", F.sum("change").over(by_day).alias("silent"),
                       (F.sum("change").over(by_day) - F.col("change")).alias("before"),
                       F.lead("day").over(by_day).alias("next"))
    midnight = F.timestamp_seconds(F.unix_date("day").cast("long") * DAY)
    quiet = (days.where((F.col("silent") > 0) & (F.date_diff("next", "day") > 1))
             .withColumn("day", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))))
             .select(*network, "day", "silent", midnight.alias("peak_from")))
    # The count before a day counts from midnight on, together with any step at midnight.
    opened = days.select(*network, "day", midnight.alias("at"), F.col("before").alias("by"))
    instants = marks.select(*network, "day", "at", "by").unionByName(opened).groupBy(
        *network, "day", "at").agg(F.sum("by").alias("by"))
    silent = F.sum("by").over(Window.partitionBy(*network, "day").orderBy("at"))
    peaks = instants.withColumn("silent", silent).groupBy(*network, "day").agg(
        F.max("silent").alias("silent"), F.min_by("at", F.struct(-F.col("silent"), "at")).alias("peak_from"))
    reporting = (facts.select(*SERIES).distinct().join(providers, "station_id")
                 .groupBy(*network).agg(F.count("*").alias("stations")))
    found, known = peaks.where("silent > 0").unionByName(quiet).alias("o"), reporting.alias("r")
    same = F.col("o.provider").eqNullSafe(F.col("r.provider")) & (F.col("o.parameter") == F.col("r.parameter"))
    return found.join(known, same).select("o.*", "r.stations").select(
        *network, "day", "silent", "peak_from", "stations")


# ------------------------------------------------------------------ changes of level

def level_shifts(facts: DataFrame, least: int = LEVEL_READINGS) -> DataFrame:
    """Where splitting each series in two leaves the least squared deviation from two means.

    Each side has ``least`` readings or more. Every day carries the number and sum of all
    readings before it, so that splits within a day need the readings of that day alone.
    Series that are too short or always show one value have no row.
    """
    whole = "decimal(38,0)"
    units = (F.col("value") * 10 ** VALUE_TYPE.scale).cast("long")
    own = facts.select(*SERIES, utc_date("measurement_timestamp").alias("day"), "measurement_timestamp",
                       units.alias("units"))
    exact = F.col("units").cast("decimal(18,0)")
    days = own.groupBy(*SERIES, "day").agg(F.count("*").alias("n"), F.sum(exact).cast(whole).alias("sum"),
                                           F.sum((exact * exact).cast("decimal(28,0)")).cast(whole).alias("squares"))
    series = Window.partitionBy(*SERIES)
    before = series.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *SERIES, "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast(t).alias(f"{c}_before")
                          for c, t in (("n", "long"), ("sum", whole))],
        *[F.sum(c).over(series).cast(t).alias(f"{c}_all") for c, t in (("n", "long"), ("sum", whole), ("squares", whole))])
    # A split lies before a reading; k readings with the sum s come before it.
    earlier = Window.partitionBy(*SERIES, "day").orderBy("measurement_timestamp").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = (own.withColumns({"k": F.count("*").over(earlier), "s": F.coalesce(F.sum(exact).over(earlier), F.lit(0))})
              .join(days.where(F.col("n_all") >= 2 * least), [*SERIES, "day"])
              .withColumns({"k": F.col("k") + F.col("n_before"), "s": (F.col("s") + F.col("sum_before")).cast(whole)})
              .where(F.col("k").between(least, F.col("n_all") - least)))
    n = F.col("n_all").cast("decimal(19,0)")
    apart = (n * F.col("s") - F.col("k").cast("decimal(19,0)") * F.col("sum_all")).cast("double")
    spread = (n * F.col("squares_all") - F.col("sum_all") * F.col("sum_all")).cast("double")
    scored = splits.withColumns({
        "spread": spread, "gain": apart * apart / (F.col("k").cast("double") * (F.col("n_all") - F.col("k")))})
    best = scored.where("spread > 0").groupBy(*SERIES).agg(
        F.min_by(F.struct("measurement_timestamp", "k", "s", "n_all", "sum_all", "gain", "spread"),
                 F.struct(-F.col("gain"), "measurement_timestamp")).alias("b")).select(*SERIES, "b.*")

    def mean(total: Column, count: Column) -> Column:
        return total.cast("double") / (count * 10 ** VALUE_TYPE.scale)

    return best.select(
        *SERIES, F.col("measurement_timestamp").alias("shift_at"), mean(F.col("s"), F.col("k")).alias("mean_before"),
        mean(F.col("sum_all") - F.col("s"), F.col("n_all") - F.col("k")).alias("mean_after"),
        (F.col("gain") / F.col("spread")).alias("explained"))
