"""Reports over the warehouse, for every requested locality at once.

Facts are filtered (pollutant, time, and the date partition when present)
before the join to the station and locality dimensions, and means are exact
decimal ``sum / count`` rounded once, halves away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.text import normalize_name
from airshed.functions.times import as_instant, day_text, instant_lit

AS_OF = "2025-07-01T00:00:00Z"
GROUP = ["locality", "country", "parameter", "unit"]


def exact_mean(v: str = "value") -> Column:
    """Exact decimal mean: sum / count keeps 22 decimals (``avg`` would round twice)."""
    return F.sum(v) / F.count(v)


def mean_2dp(mean: Column) -> Column:
    return F.round(mean, 2).cast("double")


def since(facts: DataFrame, parameter: str, start: dt.datetime | str | None) -> DataFrame:
    """Facts of one pollutant from ``start`` on, inclusive, with no upper bound."""
    out = facts.where(F.col("parameter") == parameter)
    if start is not None:
        start = as_instant(start)
        out = out.where(F.col("measurement_timestamp") >= instant_lit(start))
        if "measurement_date" in facts.columns:
            out = out.where(F.col("measurement_date") >= F.lit(start.date()))
    return out


def trailing(facts: DataFrame, parameter: str, days: int, as_of=AS_OF) -> DataFrame:
    return since(facts, parameter, as_instant(as_of) - dt.timedelta(days=days))


def dimensions(stations: DataFrame, localities: DataFrame) -> DataFrame:
    """Station and locality attributes keyed by ``station_sk``."""
    return (stations.select("station_sk", "station_id", "station_name", "locality_sk")
            .join(localities.select("locality_sk", "locality_name", "country_name"),
                  "locality_sk"))


def snowflake_join(facts: DataFrame, stations: DataFrame, localities: DataFrame) -> DataFrame:
    """Facts with their station and locality; the dimensions are the small side."""
    return facts.join(dimensions(stations, localities), "station_sk")


def _named(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("locality_name", "locality").withColumnRenamed(
        "country_name", "country")


def pm25_mean_7d(facts, stations, localities, as_of=AS_OF, days=7, parameter="pm25"):
    """One reading-weighted mean per locality, country, pollutant and unit."""
    j = _named(snowflake_join(trailing(facts, parameter, days, as_of), stations, localities))
    return j.groupBy(*GROUP).agg(mean_2dp(exact_mean()).alias("mean_value"))


def exceedance_days(facts, stations, localities, threshold=25, parameter="pm25"):
    """Distinct UTC dates with a reading strictly above the threshold, listed and counted."""
    over = since(facts, parameter, None).where(F.col("value") > F.lit(threshold))
    j = _named(snowflake_join(over, stations, localities))
    days = j.select(*GROUP, day_text("measurement_timestamp").alias("day")).distinct()
    return days.groupBy(*GROUP).agg(
        F.array_join(F.array_sort(F.collect_list("day")), ", ").alias("exceedance_days"),
        F.count("*").alias("day_count"))


def station_means(joined: DataFrame) -> DataFrame:
    """Exact mean per (locality, country, station name, pollutant, unit); namesakes pool."""
    return _named(joined).groupBy(
        "locality", "country", F.col("station_name").alias("station"), "parameter", "unit"
    ).agg(exact_mean().alias("_mean"))


def ranked(means: DataFrame) -> DataFrame:
    """Competition rank of the unrounded mean within a locality, across units."""
    w = Window.partitionBy("locality", "country").orderBy(F.col("_mean").desc())
    return means.withColumn("rnk", F.rank().over(w).cast("int"))


def no2_top_station_3d(facts, stations, localities, as_of=AS_OF, days=3, parameter="no2"):
    """Station names with the highest mean over the trailing window, ties kept."""
    j = snowflake_join(trailing(facts, parameter, days, as_of), stations, localities)
    top = ranked(station_means(j)).where(F.col("rnk") == 1)
    return top.select("locality", "country", "station", "parameter", "unit",
                      mean_2dp(F.col("_mean")).alias("mean_value"))


def station_rank(facts, stations, localities, parameter="no2"):
    """Every station group ranked by its exact all-history mean of one pollutant."""
    j = snowflake_join(since(facts, parameter, None), stations, localities)
    return ranked(station_means(j)).select(
        "locality", "country", "station", "unit",
        F.col("_mean").cast("double").alias("mean_value"), "rnk")


def top_rank_with_ties(facts, stations, localities, parameter="pm25", k=3):
    """Groups ranked k or better; every group tied at the cut stays."""
    return station_rank(facts, stations, localities, parameter).where(F.col("rnk") <= k)


REPORTS = {1: "pm25_mean_7d", 2: "pm25_exceedance_days", 3: "no2_top_station_3d"}


def _first_applying(result: DataFrame, order: list[str], line: Column) -> DataFrame:
    keyed = result.withColumn("_loc", F.lower("locality")).withColumn("_cty", F.lower("country"))
    order_key = F.struct(*[F.col(c) for c in order])
    return keyed.groupBy("_loc", "_cty").agg(F.min_by(line, order_key).alias("line"))


def insights_report(scopes: DataFrame, mean_7d: DataFrame, exceed: DataFrame,
                    top_no2: DataFrame) -> DataFrame:
    """One line per request and report: the first applying result row, or a notice.

    A result row applies when its lower-cased locality and country equal the
    request's stripped, lower-cased texts; the first in (locality, country,
    unit, station) order is reported.
    """
    lines = {
        1: _first_applying(mean_7d, ["locality", "country", "unit"], F.format_string(
            "%s, %s: mean %s over the last 7 days is %.2f %s", "locality", "country",
            "parameter", "mean_value", "unit")),
        2: _first_applying(exceed, ["locality", "country", "unit"], F.format_string(
            "%s, %s: %s above the limit on %d days: %s", "locality", "country", "parameter",
            "day_count", "exceedance_days")),
        3: _first_applying(top_no2, ["locality", "country", "unit", "station"], F.format_string(
            "%s, %s: station %s has the highest %s mean over the last 3 days, %.2f %s",
            "locality", "country", "station", "parameter", "mean_value", "unit")),
    }
    req = scopes.select("request_id", normalize_name("locality").alias("_loc"),
                        normalize_name("country").alias("_cty"), "country", "locality")
    parts = []
    for report, found_lines in lines.items():
        j = req.join(found_lines, ["_loc", "_cty"], "left")
        parts.append(j.select(
            "request_id", F.lit(report).cast("int").alias("report"),
            F.col("line").isNotNull().alias("found"),
            F.coalesce("line", F.format_string(
                "No data for %s in %s, %s", F.lit(REPORTS[report]),
                F.coalesce("locality", F.lit("(no locality)")),
                F.coalesce("country", F.lit("(no country)")))).alias("line")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grouped_mean(facts: DataFrame) -> DataFrame:
    """Exact mean per station and pollutant, unrounded and rounded to 2 places."""
    g = facts.groupBy("station_id", "parameter").agg(
        F.count("value").alias("n"), exact_mean().alias("_m"))
    return g.select("station_id", "parameter", "n", F.col("_m").cast("double").alias("mean_exact"),
                    mean_2dp(F.col("_m")).alias("mean_2dp"))


def distinct_days(joined: DataFrame) -> DataFrame:
    """Distinct UTC dates with readings per locality, country, pollutant and unit."""
    return _named(joined).select(*GROUP, F.to_date("measurement_timestamp").alias("day")).distinct()


def ordered_day_list(facts: DataFrame) -> DataFrame:
    """Per station and pollutant, its distinct UTC dates ascending, joined, and their count."""
    days = facts.select("station_id", "parameter",
                        day_text("measurement_timestamp").alias("day")).distinct()
    return days.groupBy("station_id", "parameter").agg(
        F.array_join(F.array_sort(F.collect_list("day")), ", ").alias("days"),
        F.count("*").alias("day_count"))


def first_row(facts: DataFrame) -> DataFrame:
    """The latest fact per station and pollutant (keys are unique: no ties)."""
    row = F.struct("measurement_timestamp", "value", "unit")
    g = facts.groupBy("station_id", "parameter").agg(
        F.max_by(row, F.col("measurement_timestamp")).alias("_r"))
    return g.select("station_id", "parameter", "_r.measurement_timestamp", "_r.value", "_r.unit")


def scope_filter(joined: DataFrame, scopes: DataFrame, slices: int = 32) -> DataFrame:
    """Facts of each request's locality and country, compared without case.

    One locality may hold a third of the facts and of the requests. Its facts are spread
    over ``slices``, and each of the far fewer requests is copied to every slice.
    """
    req = scopes.select("request_id", normalize_name("locality").alias("_loc"),
                        normalize_name("country").alias("_cty")).where(F.col("_loc").isNotNull())
    req = req.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    f = (joined.withColumn("_loc", F.lower("locality_name"))
         .withColumn("_cty", F.lower("country_name"))
         .withColumn("_slice", F.pmod(F.hash("station_id", "measurement_timestamp"), F.lit(slices))))
    return f.join(req, ["_loc", "_cty", "_slice"]).select(
        "request_id", "station_id", "parameter", "measurement_timestamp", "value")


def restated_means(readings: DataFrame, stations: DataFrame, localities: DataFrame, until=AS_OF,
                   days: int = 7) -> DataFrame:
    """Days on which the trailing mean that a report showed differs from today's.

    ``readings`` are one pollutant's readings from ``measurements.mark_late``. A report at a
    midnight knew what had been loaded by then. Each version of a reading counts from its
    landing to the next version's; readings that count on the same days are added up before
    they are spread over those days. ``shown`` is null where the report had no reading.
    """
    key = ["station_sk", "measurement_timestamp"]
    versions = readings.groupBy(*key, "fetched_at").agg(
        F.max_by("value", F.struct("sensor_pos", "page", "pos", "sensor_id")).alias("value"),
        F.max("late").alias("late"))
    after = Window.partitionBy(*key).orderBy("fetched_at").rowsBetween(1, Window.unboundedFollowing)
    loaded = F.when(~F.col("late"), F.col("fetched_at"))
    versions = versions.withColumns({"replaced": F.min(loaded).over(after),
                                     "latest": F.max("fetched_at").over(after).isNull()})

    def midnight_from(instant: str) -> Column:
        return F.date_add(F.to_date(F.col(instant) - F.expr("INTERVAL 1 MICROSECOND")), 1)

    first = midnight_from("measurement_timestamp")
    last = F.least(F.to_date(F.col("measurement_timestamp") + F.expr(f"INTERVAL {int(days)} DAYS")),
                   F.to_date(instant_lit(until)))

    def counts(on: Column, shown: bool, start: Column, end: Column) -> Column:
        return F.when(on, F.struct(F.lit(shown).alias("shown"), start.alias("start"), end.alias("end")))

    spans = versions.select("station_sk", "value", F.inline(F.array_compact(F.array(
        counts(F.col("latest"), False, first, last),
        counts(~F.col("late"), True, F.greatest(first, midnight_from("fetched_at")),
               F.least(last, F.date_sub(midnight_from("replaced"), 1)))))))
    sums = (spans.where(F.col("start") <= F.col("end")).groupBy("station_sk", "shown", "start", "end")
            .agg(F.sum("value").alias("total"), F.count("*").alias("n"))
            .withColumn("day", F.explode(F.sequence("start", "end"))))

    def mean(of: Column) -> Column:
        total = F.sum(F.when(of, F.col("total"))).cast("decimal(20,4)")
        return mean_2dp(total / F.sum(F.when(of, F.col("n"))))

    named = _named(snowflake_join(sums, stations, localities))
    return (named.groupBy("day", "locality", "country")
            .agg(mean(F.col("shown")).alias("shown"), mean(~F.col("shown")).alias("actual"))
            .where(~F.col("shown").eqNullSafe(F.col("actual"))))
