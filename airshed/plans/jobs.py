"""Load jobs: refresh the warehouse from landed tables, table by table.

Each step commits its table before the next one reads it, in the order
countries, localities, stations (with watermark seeds), facts, watermarks,
reports. A measurement load stages its batch in the run log first, merges the
facts, and only then advances the watermarks; a load that stopped in between
is finished by the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.plans import localities as L
from airshed.plans import measurements as M
from airshed.plans import reports as R
from airshed.plans import watermarks as W
from airshed.plans.model import Dimensions, dimension_step, loaded_sensors, reading_step
from airshed.schemas import FACT_PARTITIONS, FACT_STORED, WAREHOUSE
from airshed.sources.landed import Landing
from airshed.warehouse import FACT_KEY_SK, FACT_ORDER, Warehouse

WATERMARKS = "ctrl_parameter_high_watermark"

STATION_QUARANTINE = T.StructType([
    T.StructField("country_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()), T.StructField("pos", T.IntegerType()),
    T.StructField("station_id", T.LongType()), T.StructField("station_name", T.StringType()),
    T.StructField("provider_name", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("locality", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])

#: What a staged fact does to the stored ones.
INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"

#: Monitored sensors of loaded stations, as of the last refresh of the dimensions.
SENSORS = "loaded_sensors"
SENSOR_TABLE = T.StructType([
    T.StructField("sensor_id", T.LongType()), T.StructField("station_id", T.LongType()),
    T.StructField("station_sk", T.IntegerType()), T.StructField("parameter_id", T.LongType()),
    T.StructField("parameter_sk", T.IntegerType()), T.StructField("parameter_name", T.StringType()),
    T.StructField("unit", T.StringType()), T.StructField("sensor_pos", T.IntegerType()),
])

#: Landed reading files, and sensors, whose readings the facts already hold.
LOADED_FILES = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
    T.StructField("modificationTime", T.TimestampType())])
LOADED_SENSORS = T.StructType([
    T.StructField("sensor_id", T.LongType()), T.StructField("station_id", T.LongType())])
LOADED = {"read_files": LOADED_FILES, "read_sensors": LOADED_SENSORS}


def stored_state(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read(name) for name in WAREHOUSE}


def refresh_dimensions(landing: Landing, wh: Warehouse, with_sensors: bool = True) -> Dimensions:
    """Countries, localities and stations for all requests; seeds missing watermarks.

    A caller that lands the sensor lists only later leaves them to ``refresh_sensors``.
    """
    dims = dimension_step(landing, stored_state(wh), commit=wh.write)
    rejects = dims.matched.where(F.size("reasons") > 0).select(*STATION_QUARANTINE.fieldNames())
    wh.write("quarantine_stations", wh.read("quarantine_stations", STATION_QUARANTINE)
             .unionByName(rejects).dropDuplicates(["country_id", "fetched_at", "page", "pos"]),
             STATION_QUARANTINE)
    wh.write(WATERMARKS, W.seed_watermarks(dims.stations, dims.config, wh.read(WATERMARKS)))
    if with_sensors:
        refresh_sensors(landing, wh)
    return dims


def refresh_sensors(landing: Landing, wh: Warehouse) -> DataFrame:
    """Store which sensors loads read: the monitored ones of loaded stations."""
    return wh.write(SENSORS, loaded_sensors(landing, wh.read("dim_station"),
                                            wh.read("config_parameter_to_monitor")), SENSOR_TABLE)


@dataclass
class LoadRun:
    run: str
    staged: DataFrame
    finished: bool = False
    skipped_late: int | None = None

    @property
    def changes(self) -> DataFrame:
        return fact_changes(self.staged)


def staged_facts(wh: Warehouse, winners: DataFrame, days: DataFrame) -> DataFrame:
    """Winning readings as facts, with what each does to the stored fact of its key.

    ``change`` is 'inserted', 'updated' or 'unchanged', which holds for an equal value and
    for one that landed before the stored value; ``old_value`` is that value. ``newer`` tells
    which rows a merge would store. ``days`` covers the partitions of the winners.
    """
    order = F.struct(*FACT_ORDER)
    old = wh.read_touched_facts(days).select(*FACT_KEY_SK, F.col("value").alias("old_value"),
                                             order.alias("_old_order"))
    newer = F.col("_old_order").isNull() | (order > F.col("_old_order"))
    change = (F.when(F.col("_old_order").isNull(), INSERTED)
              .when(newer & (F.col("value") != F.col("old_value")), UPDATED).otherwise(UNCHANGED))
    return (M.with_fact_date(winners).join(old, FACT_KEY_SK, "left")
            .select(*FACT_STORED.fieldNames(), "parameter_sk", "old_value", change.alias("change"),
                    newer.alias("newer")))


def finish_unfinished(wh: Warehouse) -> list[str]:
    """Finish partition replacements and loads that stopped half-way.

    A load that staged its batch has its rejects and facts merged again, which is idempotent
    whether or not the earlier merges completed, and then its watermarks are advanced.
    """
    wh.finish_merges()
    done = wh.unfinished_runs()
    for run in done:
        wh.merge_load(wh.read_part(run, "rejects"), wh.read_part(run, "batch").where("newer"))
        wh.mark(run, "facts_written")
        _close(wh, run)
    return done


def _close(wh: Warehouse, run: str) -> None:
    """Advance the watermarks past a run's facts, and note what the run has read."""
    high_water = W.batch_high_water(wh.read_part(run, "batch"))
    if wh.has_part(run, "owing"):
        high_water = high_water.join(wh.read_part(run, "owing"), M.SURROGATE_KEYS, "left_anti")
    wh.write(WATERMARKS, W.advance_watermarks(wh.read(WATERMARKS), high_water))
    for part in LOADED:
        if wh.has_part(run, part):
            # Appended once more after a stop, which changes nothing for those who read it.
            wh.read_part(run, part).write.mode("append").parquet(f"{wh.root}/{part}")
    wh.mark(run, "done")


def unread(landing: Landing, wh: Warehouse, run: str, sensors: DataFrame) -> DataFrame:
    """Landed readings that no finished load has read, and all those of sensors new to the loads.

    Files are known by path, size and time. A table that a DataFrame stands in for is read whole.
    """
    files, name = landing.files("measurement_records"), "measurement_records"
    if files is None:
        return landing.table(name)
    fresh = {"read_files": files, "read_sensors": sensors.select("sensor_id", "station_id").distinct()}
    first = not any(wh.has(part) for part in LOADED)
    for part, schema in LOADED.items():
        if not first:
            known = wh.spark.read.schema(schema).parquet(f"{wh.root}/{part}")
            fresh[part] = fresh[part].join(known, schema.fieldNames(), "left_anti")
        fresh[part] = wh.store_part(run, part, fresh[part].coalesce(1))
    if first:
        return landing.table(name)
    new = landing.from_files(name, [r[0] for r in fresh["read_files"].select("path").collect()])
    if fresh["read_sensors"].isEmpty():
        return new
    # Readings that are in both parts are copies, as any landed twice.
    return new.unionByName(landing.table(name).join(
        fresh["read_sensors"].select("sensor_id").distinct(), "sensor_id", "left_semi"))


def load_measurements(landing: Landing, wh: Warehouse, skip_late: bool = True,
                      stop_after: str | None = None, count_late: bool = False,
                      windows: DataFrame | None = None, owing: DataFrame | None = None,
                      incomplete: bool = False) -> LoadRun:
    """Load the landed readings of monitored sensors of loaded stations that are new.

    Readings behind the stored watermark, or behind a reading landed earlier in
    the same batch, are skipped when ``skip_late``; the last landed reading of
    each fact key wins. Rejected readings go to the reading quarantine.
    ``stop_after='staged'`` stops before the first merge and ``'facts'`` before the
    watermark write, as a crash would.
    ``count_late`` also counts the distinct readings skipped as late.
    With ``windows`` (see ``in_windows``) only readings inside their sensor's range load.
    The watermarks of ``owing`` stations and pollutants stay, as some of their readings are
    missing; ``incomplete`` marks a run whose input is known to lack something.
    """
    finish_unfinished(wh)
    run, sensors = wh.new_run(), wh.read(SENSORS, SENSOR_TABLE)
    if owing is not None:
        wh.store_part(run, "owing", owing)
    if incomplete:
        wh.mark(run, "incomplete")
    records = landing.measurement_records if windows is not None else unread(landing, wh, run, sensors)
    checked = wh.store_part(run, "readings", M.with_sensors(M.with_checks(records), sensors))
    wh.store_part(run, "rejects", M.rejected(checked, "station_id"))
    kept = M.candidate_facts(checked)
    if windows is not None:
        kept = W.in_windows(kept, windows)
    days = M.with_fact_date(kept).select(*FACT_PARTITIONS)
    late = 0 if count_late else None
    if skip_late:
        marked = M.mark_late(kept, wh.read(WATERMARKS), M.SURROGATE_KEYS)
        kept = marked.where(~F.col("late"))
        if count_late:
            late = marked.where("late").select(*M.READING_POSITION, "station_id").distinct().count()
    staged = wh.store_part(run, "batch", staged_facts(wh, M.key_winners(kept), days))
    wh.mark(run, "staged")
    # Everything that follows reads the smaller tables above.
    wh.drop_own(wh.run_path(run, "readings"))
    result = LoadRun(run, staged, skipped_late=late)
    if stop_after == "staged":
        return result
    wh.merge_load(wh.read_part(run, "rejects"), staged.where("newer"))
    wh.mark(run, "facts_written")
    if stop_after == "facts":
        return result
    _close(wh, run)
    result.finished = True
    return result


def fact_changes(staged: DataFrame, *by: str) -> DataFrame:
    """Per station, pollutant and day: a load's new, changed and unchanged facts."""
    return staged.groupBy(*by, "station_sk", "parameter", "measurement_date").agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in (INSERTED, UPDATED, UNCHANGED)])


def backfill_late(landing: Landing, wh: Warehouse) -> DataFrame:
    """Complete the facts with readings that loads skipped as late; returns what that changed.

    Every valid reading competes for its fact key, and the last landed one wins, so a
    late reading never replaces a value that landed after it. Watermarks stay as they
    are, and a second backfill changes nothing. The changes are stored before the facts.
    """
    finish_unfinished(wh)
    config = wh.read("config_parameter_to_monitor")
    best = reading_step(landing, wh.read("dim_station"), config, skip_late=False).batch
    days = M.with_fact_date(best).select(*FACT_PARTITIONS)
    complete = wh.write("backfill_batch", staged_facts(wh, best, days))
    changes = wh.write("backfill_changes", complete.where(F.col("change") != UNCHANGED).select(
        *FACT_KEY_SK, "old_value", "value"))
    wh.merge_facts(complete.where("newer"))
    return changes


def run_log(wh: Warehouse, runs: DataFrame) -> DataFrame:
    """Staged facts, changed partitions, rejects and state of the given measurement loads.

    ``runs`` has ``run`` and any columns to carry along. A load counts as finished once
    its watermarks are written.
    """
    def part(name: str) -> DataFrame:
        return (wh.spark.read.parquet(*[wh.run_path(r, name) for r in wh.runs() if wh.has_part(r, name)])
                .withColumn("run", F.regexp_extract(F.input_file_name(), r"/(run\d+)/", 1)))

    changed = F.col("change") != UNCHANGED
    facts = part("batch").groupBy("run").agg(
        F.count("*").alias("staged"),
        F.count_distinct(F.when(changed, F.struct(*FACT_PARTITIONS))).alias("partitions"))
    rejects = (part("rejects").where("station_id is not null")
               .select("run", *M.READING_POSITION).distinct()
               .groupBy("run").agg(F.count("*").alias("rejects")))
    done = [r for r in wh.runs() if wh.marked(r, "done")]
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("staged", "partitions", "rejects")]
    return (runs.join(facts, "run", "left").join(rejects, "run", "left")
            .select(*runs.columns, *counts, F.col("run").isin(done).alias("finished")))


def facts_by_id(wh: Warehouse) -> DataFrame:
    """Stored facts with station_id, in the columns reports and audits use."""
    return (wh.read_facts().join(wh.read("dim_station").select("station_sk", "station_id"),
                                 "station_sk"))


def write_reports(wh: Warehouse, as_of) -> dict[str, DataFrame]:
    """The three reports over the stored warehouse, committed as report tables."""
    facts, st, loc = wh.read_facts(), wh.read("dim_station"), wh.read("dim_locality")
    out = {}
    for name, df in (("report_pm25_mean_7d", R.pm25_mean_7d(facts, st, loc, as_of)),
                     ("report_pm25_exceedance_days", R.exceedance_days(facts, st, loc)),
                     ("report_no2_top_station_3d", R.no2_top_station_3d(facts, st, loc, as_of))):
        out[name] = wh.write(name, df, df.schema)
    return out


def request_status(wh: Warehouse, dims: Dimensions) -> DataFrame:
    """Per request: whether its country loads, its loaded stations and their facts.

    Requests are reduced to their (country, locality) match key, stations and
    fact counts are found per key, and the result is fanned back out, so
    requests differing only in case or white space get equal values.
    """
    stations = wh.read("dim_station").select("station_id", "station_sk")
    per_key = dims.matched.select(*L.SCOPE_KEY, "station_id").join(stations, "station_id").distinct()
    fact_counts = wh.read_facts().groupBy("station_sk").agg(F.count("*").alias("_facts"))
    per_key = (per_key.join(fact_counts, "station_sk", "left")
               .groupBy(*L.SCOPE_KEY).agg(F.count("*").alias("stations"),
                                          F.coalesce(F.sum("_facts"), F.lit(0)).alias("readings")))
    req = dims.match.select("request_id", "error", "country_id",
                            L.match_key("locality").alias("locality_key"))
    j = req.join(per_key, L.SCOPE_KEY, "left")
    found = F.col("error").isNull()
    stations_n = F.when(found, F.coalesce("stations", F.lit(0))).otherwise(F.lit(0))
    return j.select(
        "request_id", found.alias("country_found"), stations_n.cast("long").alias("stations"),
        F.when(found, F.coalesce("readings", F.lit(0))).otherwise(F.lit(0)).cast("long")
        .alias("readings"),
        F.when(~found, "no_country").when(stations_n == 0, "no_stations").otherwise("loaded")
        .alias("status"))


def warehouse_refresh(landing: Landing, wh: Warehouse, as_of=R.AS_OF) -> DataFrame:
    """The whole refresh for all requests; returns one committed status row per request."""
    dims = refresh_dimensions(landing, wh)
    load_measurements(landing, wh)
    status = wh.write("refresh_status", request_status(wh, dims), STATUS)
    reports = write_reports(wh, as_of)
    loaded = landing.report_scopes.join(status.where(F.col("status") == "loaded"),
                                        "request_id", "left_semi")
    lines = R.insights_report(loaded, reports["report_pm25_mean_7d"],
                              reports["report_pm25_exceedance_days"],
                              reports["report_no2_top_station_3d"])
    wh.write("report_lines", lines, REPORT_LINES)
    return status


STATUS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("country_found", T.BooleanType()),
    T.StructField("stations", T.LongType()), T.StructField("readings", T.LongType()),
    T.StructField("status", T.StringType()),
])

REPORT_LINES = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("report", T.IntegerType()),
    T.StructField("found", T.BooleanType()), T.StructField("line", T.StringType()),
])
