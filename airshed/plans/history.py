"""What became of the landed readings and requests, and what the facts leave out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.text import matchable, strip_space
from airshed.functions.times import instant_lit
from airshed.plans import measurements as M
from airshed.schemas import MAX_LENGTH

SERIES = ["station_id", "parameter"]


# ------------------------------------------------------------------ rejected input

def reasons_per_day(source: str, rows: DataFrame) -> DataFrame:
    """Rows per landing day and reason, with all rows of the day in ``landed``.

    ``rows`` has ``fetched_at`` and ``reasons``, an array that is empty for accepted rows.
    """
    # Every row counts once under no reason, and once under each of its reasons.
    marks = F.explode(F.array_append("reasons", F.lit(None).cast("string")))
    counts = rows.select(F.to_date("fetched_at").alias("day"), marks.alias("reason")).groupBy(
        "day", "reason").agg(F.count("*").alias("rejected"))
    landed = F.max(F.when(F.col("reason").isNull(), F.col("rejected")))
    counts = counts.withColumn("landed", landed.over(Window.partitionBy("day")))
    return counts.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "day", "reason", "rejected", "landed")


def request_rejects(match: DataFrame) -> DataFrame:
    """Requests that break the warehouse's required fields, text lengths or unique codes.

    ``match`` comes from ``countries.country_match``. A country code belongs to the
    earliest request that uses it without another fault of its country.
    """
    found = F.col("error").isNull()

    def longer(column: str, table: str, name: str) -> Column:
        return found & (F.length(column) > MAX_LENGTH[table, name])

    code_long = longer("country_code", "config_country", "country_code")
    name_long = longer("country_name", "config_country", "country_name")
    sound = found & ~code_long & ~name_long
    owner = match.where(sound).groupBy("country_code").agg(
        F.min_by("country_id", F.struct("requested_at", "request_id")).alias("_owner"))
    text = strip_space("locality")
    checked = match.join(owner, "country_code", "left").withColumn("reasons", F.array_compact(F.array(
        F.when(F.col("error") == "not_found", "country_not_found"),
        F.when(F.col("error") == "invalid_record", "country_invalid"),
        F.when(code_long, "country_code_too_long"),
        F.when(name_long, "country_name_too_long"),
        F.when(found & (F.col("_owner") != F.col("country_id")), "country_code_taken"),
        F.when(~F.coalesce(matchable(text), F.lit(False)), "locality_missing"),
        F.when(F.length(text) > MAX_LENGTH["dim_locality", "locality_name"], "locality_too_long"))))
    return checked.where(F.size("reasons") > 0).select("request_id", "reasons")


# ------------------------------------------------------------------ gaps

def reading_gaps(facts: DataFrame, as_of, hours: int = 2) -> DataFrame:
    """Stretches of over ``hours`` without a fact of a station and pollutant.

    ``gap_end`` is null for series still silent at ``as_of``. Facts are compared within
    their day, and days by their first and last fact, so that a station reporting every
    second never meets one task with its whole history.
    """
    limit = F.expr(f"INTERVAL {int(hours)} HOURS")
    day = [*SERIES, "measurement_date"]
    ts = F.col("measurement_timestamp")
    later = F.lead("measurement_timestamp").over(Window.partitionBy(*day).orderBy(ts))
    within = facts.select(*SERIES, ts.alias("gap_start"), later.alias("gap_end")).where(
        F.col("gap_end") > F.col("gap_start") + limit)
    days = facts.groupBy(*day).agg(F.min(ts).alias("_first"), F.max(ts).alias("gap_start"))
    next_day = F.lead("_first").over(Window.partitionBy(*SERIES).orderBy("measurement_date"))
    between = days.select(*SERIES, "gap_start", next_day.alias("gap_end")).where(
        F.coalesce("gap_end", instant_lit(as_of)) > F.col("gap_start") + limit)
    return within.unionByName(between)


# ------------------------------------------------------------------ reconciliation

# The outcomes of a reading. The first that applies at any of its stations counts.
OUTCOMES = ["loaded", "superseded", "late", "rejected", "not_requested", "not_monitored"]


def reading_outcomes(checked: DataFrame, monitored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct landed readings per landing month and outcome.

    ``checked`` comes from ``measurements.with_checks``, ``monitored`` holds all monitored
    sensors and ``loaded`` those of loaded stations. Each reading gives one row for every
    outcome it may have; one aggregation by landing position keeps the first and drops copies.
    """
    def outcome(name: str) -> Column:
        return F.lit(OUTCOMES.index(name))

    sensors = (monitored.select("sensor_id").distinct()
               .join(loaded.select("sensor_id", F.lit(True).alias("_loaded")).distinct(),
                     "sensor_id", "left")
               .select("sensor_id", F.coalesce("_loaded", F.lit(False)).alias("_loaded")))
    fallback = checked.join(sensors, "sensor_id", "left").select(
        *M.READING_POSITION,
        F.when(F.col("_loaded").isNull(), outcome("not_monitored"))
        .when(~F.col("_loaded"), outcome("not_requested")).otherwise(outcome("rejected")).alias("o"))
    marked = M.mark_late(M.candidate_facts(M.monitored_readings(checked, loaded)))
    valid = marked.select(*M.READING_POSITION, F.when(F.col("late"), outcome("late"))
                          .otherwise(outcome("superseded")).alias("o"))
    won = M.key_winners(marked.where(~F.col("late"))).select(
        "sensor_id", F.col("landed_at").alias("fetched_at"), F.col("landed_page").alias("page"),
        F.col("landed_pos").alias("pos"), outcome("loaded").alias("o"))
    first = fallback.unionByName(valid).unionByName(won).groupBy(*M.READING_POSITION).agg(
        F.min("o").alias("o"))
    names = F.array(*[F.lit(n) for n in OUTCOMES])
    return first.groupBy(F.date_format("fetched_at", "yyyy-MM").alias("month"),
                         names[F.col("o")].alias("outcome")).agg(F.count("*").alias("readings"))
