"""Runnable tasks over a landing folder: each takes ``(spark, landing_dir)``.

A landing folder holds the landed tables (see ``airshed.sources.Landing``).
Tasks that need the built warehouse run the whole refresh once per landing
folder and session, under ``spark.checkpoint.dir``, and read the committed
tables; tasks that only inspect landed records plan directly on them.
Defaults follow the reports' conventions (as_of 2025-07-01T00:00:00Z).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numbers import number_of, round4_of
from airshed.functions.text import matchable, normalize_name
from airshed.functions.times import day_text, instant_lit, parse_instant
from airshed.operators import merge as MG
from airshed.operators.keys import assign_surrogate_keys
from airshed.operators.latest import first_per_key
from airshed.operators.quality import broken_rules, orphans, repeated_keys
from airshed.operators.select import select_rows
from airshed.plans import countries as C
from airshed.plans import history as H
from airshed.plans import jobs as J
from airshed.plans import localities as L
from airshed.plans import measurements as M
from airshed.plans import places as P
from airshed.plans import reports as R
from airshed.plans import sensors as S
from airshed.plans import series as SE
from airshed.plans import stations as ST
from airshed.plans import summaries as SM
from airshed.plans import watermarks as W
from airshed.plans.model import loaded_sensors, reading_step
from airshed.schemas import WAREHOUSE, type_name
from airshed.session import new_run_dir
from airshed.sources.landed import Landing
from airshed.warehouse import FACTS, Warehouse

CUT_STATIONS = "2024-07-01T00:00:00Z"
CUT_READINGS = "2025-01-01T00:00:00Z"
FACT_COLUMNS = ["station_id", "parameter", "measurement_timestamp", "value", "unit"]
#: Tasks that share the positions of one input split, which are far larger in memory than in a file.
TASKS_PER_SPLIT = 8

_BUILT: dict[tuple[str, str], Warehouse] = {}


def landing(spark: SparkSession, landing_dir: str) -> Landing:
    return Landing(spark, landing_dir)


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, name))


def built_warehouse(spark: SparkSession, landing_dir: str) -> Warehouse:
    """The warehouse a full refresh builds from ``landing_dir``, built once per state of its files."""
    land = landing(spark, landing_dir)
    key = (spark.sparkContext.applicationId, landing_dir, land.state())
    if key not in _BUILT:
        wh = fresh_warehouse(spark, "warehouse")
        J.warehouse_refresh(land, wh)
        _BUILT[key] = wh
    return _BUILT[key]


def built_dimensions(spark: SparkSession, landing_dir: str) -> Warehouse:
    """A warehouse with countries, localities and stations, which reads no readings."""
    wh = fresh_warehouse(spark, "dimensions")
    J.refresh_dimensions(landing(spark, landing_dir), wh)
    return wh


def _facts(wh: Warehouse) -> DataFrame:
    return J.facts_by_id(wh)


def _stations_named(wh: Warehouse) -> DataFrame:
    return wh.read("dim_station").join(
        wh.read("dim_locality").select("locality_sk", "locality_name"), "locality_sk")


# ------------------------------------------------------------------ landed records

def page_completeness(spark, landing_dir):
    """Per sensor response: pages numbered without gaps, full pages before a short last one."""
    recs = landing(spark, landing_dir).measurement_records.select(*M.READING_POSITION)
    # Responses are dealt out once, to more tasks the more is read, so that each holds few of them.
    recs = recs.repartition(TASKS_PER_SPLIT * recs.rdd.getNumPartitions(), "sensor_id", "fetched_at").distinct()
    pages = recs.groupBy("sensor_id", "fetched_at", "page").agg(
        F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"))
    last = F.max("page")
    full = (F.col("n") == 200) & (F.col("lo") == 0) & (F.col("hi") == 199)
    g = pages.groupBy("sensor_id", "fetched_at").agg(
        last.alias("pages"), F.sum("n").alias("rows"), F.count("*").alias("_distinct_pages"),
        F.min("page").alias("_first"),
        F.max_by(F.col("n"), F.col("page")).alias("_last_n"),
        F.count_if(~full).alias("_not_full"),
        F.max_by(~full, F.col("page")).alias("_last_not_full"))
    # Every page but the last must be full; the last must be short.
    complete = ((F.col("_first") == 1) & (F.col("_distinct_pages") == F.col("pages"))
                & (F.col("_last_n") < 200)
                & ((F.col("_not_full") - F.col("_last_not_full").cast("int")) == 0))
    return g.select("sensor_id", "fetched_at", F.col("pages").cast("int"),
                    F.col("rows").cast("long"), complete.alias("complete"),
                    (F.floor(F.col("rows") / 200) + 1).cast("long").alias("requests"))


def page_union(spark, landing_dir):
    """Per sensor response: its rows (copies included), pages, and first and last instants."""
    recs = landing(spark, landing_dir).measurement_records
    order = F.struct("page", "pos")
    utc = F.col("period.datetimeFrom.utc")
    return recs.groupBy("sensor_id", "fetched_at").agg(
        F.count("*").alias("rows"), F.count_distinct("page").cast("int").alias("pages"),
        F.min_by(F.struct(utc.alias("u")), order)["u"].alias("first_utc"),
        F.max_by(F.struct(utc.alias("u")), order)["u"].alias("last_utc"))


def sensor_explode(spark, landing_dir):
    return S.sensor_explode(landing(spark, landing_dir).distinct("location_details"))


def value_rounding(spark, landing_dir):
    """Each distinct reading text, read as a number and rounded as the source system does."""
    vals = landing(spark, landing_dir).measurement_records.select("value").distinct()
    return vals.select("value", number_of(F.col("value")).alias("number")).withColumn(
        "rounded", round4_of(F.col("number")))


def timestamp_parse(spark, landing_dir):
    """Each distinct reading time text as a UTC instant and date."""
    utc = landing(spark, landing_dir).measurement_records.select(
        F.col("period.datetimeFrom.utc").alias("utc")).distinct()
    return utc.withColumn("instant", parse_instant(F.col("utc"))).withColumn(
        "day", day_text("instant"))


def name_normalize(spark, landing_dir):
    """Each distinct locality or country text with its match form."""
    land = landing(spark, landing_dir)
    texts = (land.location_records.select(F.col("locality").alias("text"))
             .unionByName(land.report_scopes.select(F.col("locality").alias("text")))
             .unionByName(land.report_scopes.select(F.col("country").alias("text")))).distinct()
    return texts.withColumn("norm", normalize_name("text")).withColumn(
        "matchable", F.coalesce(matchable(F.col("norm")), F.lit(False)))


def measurement_rejects(spark, landing_dir):
    """Rejected readings with their reason; copies are dropped among the few that fail."""
    rejects = M.measurement_rejects(landing(spark, landing_dir).measurement_records)
    return rejects.dropDuplicates(M.READING_POSITION)


def monitored_sensors(spark, landing_dir):
    land = landing(spark, landing_dir)
    return S.monitored_sensors(land.distinct("location_details"), land.monitor_config).drop(
        "sensor_pos")


def _all_candidates(land: Landing) -> DataFrame:
    """Valid readings of every monitored sensor; copies are dropped once they are narrow."""
    sensors = S.monitored_sensors(land.distinct("location_details"), land.monitor_config)
    flat = M.measurement_flatten(M.monitored_readings(land.measurement_records, sensors))
    return flat.dropDuplicates([*M.READING_POSITION, "station_id"])


def measurement_flatten(spark, landing_dir):
    """Valid readings of every monitored sensor as typed candidate facts."""
    return _all_candidates(landing(spark, landing_dir)).select(
        "sensor_id", "fetched_at", "page", "pos", "station_id", "parameter", "unit",
        "measurement_timestamp", "value")


def approx_distinct_sensors_per_day(spark, landing_dir):
    """Approximate distinct reporting sensors per pollutant and UTC day (2% standard error)."""
    flat = _all_candidates(landing(spark, landing_dir))
    return flat.groupBy("parameter", F.to_date("measurement_timestamp").alias("day")).agg(
        F.approx_count_distinct("sensor_id", 0.02).alias("sensors"))


def station_flatten(spark, landing_dir):
    return ST.station_flatten(landing(spark, landing_dir).distinct("location_records"))


def row_constraint_rejects(spark, landing_dir):
    """Landed station records breaking the station table's constraints, written to quarantine."""
    _, bad = ST.check_stations(station_flatten(spark, landing_dir))
    out = bad.select(*ST.LANDING_POSITION, "station_id", "reasons")
    wh = fresh_warehouse(spark, "station_quarantine")
    return wh.write("quarantine_station_records", out, out.schema)


def station_current_state(spark, landing_dir):
    return ST.station_current_state(landing(spark, landing_dir).distinct("location_records"))


def table_select(spark, landing_dir, criteria=None):
    """Station records selected by equality criteria; a None value means null."""
    criteria = {"country_id": 47, "provider_name": None} if criteria is None else criteria
    return select_rows(station_flatten(spark, landing_dir), criteria).select(
        *ST.LANDING_POSITION, "station_id", "station_name", "provider_name")


def unique_violations(spark, landing_dir):
    """Country key values held by more than one position within one catalogue landing."""
    cat = landing(spark, landing_dir).distinct("country_catalog")
    keyed = cat.select(
        "fetched_at", "page", "pos",
        F.explode(F.array(
            F.struct(F.lit("id").alias("key_name"), F.col("id").cast("string").alias("key_value")),
            F.struct(F.lit("code").alias("key_name"), F.col("code").alias("key_value")),
            F.struct(F.lit("code_name").alias("key_name"),
                     F.concat_ws("|", "code", "name").alias("key_value"))
            )).alias("k"),
        "code", "name")
    keyed = keyed.where(F.col("k.key_value").isNotNull() & (
        (F.col("k.key_name") != "code_name") | (F.col("code").isNotNull() & F.col("name").isNotNull())))
    flat = keyed.select("fetched_at", "page", "pos", "k.key_name", "k.key_value")
    return repeated_keys(flat, ["fetched_at", "key_name", "key_value"])


def foreign_key_orphans(spark, landing_dir):
    """References without a parent: readings to sensors, stations to countries, details to stations."""
    land = landing(spark, landing_dir)
    sensor_ids = S.sensor_explode(land.distinct("location_details")).select("sensor_id")
    # Copies are dropped among the orphans only, which are few.
    readings = orphans(land.measurement_records.select(*M.READING_POSITION), "sensor_id",
                       sensor_ids, "sensor_id").distinct()
    stations = orphans(land.distinct("location_records"), "country_id",
                       land.country_catalog.select(F.col("id")), "id")
    details = orphans(land.distinct("location_details"), "station_id",
                      land.location_records.select("station_id"), "station_id")
    parts = [readings.groupBy(F.col("sensor_id").alias("id")).count()
             .withColumn("relation", F.lit("reading_sensor")),
             stations.groupBy(F.col("country_id").alias("id")).count()
             .withColumn("relation", F.lit("station_country")),
             details.groupBy(F.col("station_id").alias("id")).count()
             .withColumn("relation", F.lit("detail_station"))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("relation", "id", F.col("count").alias("n"))


def country_match(spark, landing_dir):
    land = landing(spark, landing_dir)
    return C.country_match(land.report_scopes, land.distinct("country_catalog")).select(
        "request_id", "country_id", "country_code", "country_name", "error")


def _scopes(land: Landing) -> DataFrame:
    return L.scope_keys(C.country_match(land.report_scopes, land.distinct("country_catalog")))


def locality_filter(spark, landing_dir):
    land = landing(spark, landing_dir)
    return L.locality_filter(_scopes(land), land.distinct("location_records"))


def locality_country_lookup(spark, landing_dir):
    """Each landed station record with the code and name of its requested country."""
    land = landing(spark, landing_dir)
    cat = land.distinct("country_catalog").where(F.col("id").isNotNull())
    chosen = first_per_key(cat, ["id"], C.LATEST_IN_CATALOGUE, keep=["code", "name"])
    recs = land.distinct("location_records")
    return recs.join(chosen.select(F.col("id").alias("country_id"),
                                   F.col("code").alias("country_code"),
                                   F.col("name").alias("country_name")), "country_id").select(
        "country_id", "fetched_at", "page", "pos", "station_id", "country_code", "country_name")


def locality_key_conflicts(spark, landing_dir):
    """Locality names requested for several countries or in several spellings."""
    land = landing(spark, landing_dir)
    scopes = _scopes(land)
    loading = L.loading_scopes(scopes, L.matched_records(scopes, land.distinct("location_records")))
    latest = first_per_key(loading, ["locality_key"],
                           [("requested_at", False), ("request_id", False)],
                           keep=["country_name"])
    g = loading.groupBy("locality_key").agg(
        F.count_distinct("country_id").alias("countries"),
        F.count_distinct("locality_text").alias("spellings"))
    return (g.where((F.col("countries") > 1) | (F.col("spellings") > 1))
            .join(latest, "locality_key")
            .select(F.col("locality_key").alias("name"), "countries", "spellings",
                    F.col("country_name").alias("kept_country")))


# ------------------------------------------------------------------ keyed writes on stations

def _station_versions(land: Landing, cut=CUT_STATIONS):
    """(T, S): latest station_flatten row per station before the cut, and from it on."""
    flat = ST.station_flatten(land.distinct("location_records")).where(
        F.col("station_id").isNotNull())
    cols = ["station_id", "station_name", "provider_name", "latitude", "longitude", "locality"]
    before = ST.latest_landing(flat.where(F.col("fetched_at") < instant_lit(cut))).select(*cols)
    after = ST.latest_landing(flat.where(F.col("fetched_at") >= instant_lit(cut))).select(*cols)
    return before, after


def insert_rows(spark, landing_dir, cut=CUT_STATIONS):
    """Append later stations to the earlier table; report conflicts and append only if none."""
    t, s = _station_versions(landing(spark, landing_dir), cut)
    wh = fresh_warehouse(spark, "insert_rows")
    target = wh.write("stations", t, t.schema)
    found = MG.insert_conflicts(target, s, ["station_id"])
    conflicts = wh.write("conflicts", found, found.schema)
    if conflicts.isEmpty():
        wh.write("stations", MG.append_rows(target, s), t.schema)
    return conflicts


def update_matched(spark, landing_dir, cut=CUT_STATIONS):
    t, s = _station_versions(landing(spark, landing_dir), cut)
    return MG.update_matched(t, s, ["station_id"], ["station_name", "provider_name"])


def upsert_rows(spark, landing_dir, cut=CUT_STATIONS):
    t, s = _station_versions(landing(spark, landing_dir), cut)
    return MG.upsert(t, s, ["station_id"], ["station_name", "provider_name", "latitude",
                                             "longitude"])


def insert_if_absent(spark, landing_dir, cut=CUT_STATIONS):
    """Earlier stations unchanged, plus stations first seen later (their first landing)."""
    land = landing(spark, landing_dir)
    t, _ = _station_versions(land, cut)
    flat = ST.station_flatten(land.distinct("location_records")).where(
        F.col("station_id").isNotNull() & (F.col("fetched_at") >= instant_lit(cut)))
    return MG.insert_if_absent(t, flat.select(*t.columns, "fetched_at", "page", "pos"),
                               ["station_id"],
                               [("fetched_at", True), ("page", True), ("pos", True)])


def merge_returning(spark, landing_dir, cut=CUT_STATIONS):
    """Keys of the later stations tagged 'insert' or 'update' by an upsert."""
    t, s = _station_versions(landing(spark, landing_dir), cut)
    acted = MG.upsert_actions(t, s, ["station_id"],
                              ["station_name", "provider_name", "latitude", "longitude"])
    return acted.where(F.col("_action") != "keep").select(
        "station_id", F.col("_action").alias("action"))


def surrogate_keys(spark, landing_dir, cut=CUT_STATIONS):
    """Keys for stations landed before the cut, then for all: old keys stay, new ones follow."""
    land = landing(spark, landing_dir)
    flat = ST.station_flatten(land.distinct("location_records")).where(
        F.col("station_id").isNotNull())
    ids_before = flat.where(F.col("fetched_at") < instant_lit(cut)).select("station_id").distinct()
    ids_all = flat.select("station_id").distinct()
    wh = fresh_warehouse(spark, "surrogate_keys")
    schema = WAREHOUSE["dim_station"]["station_sk"]
    from pyspark.sql import types as T
    keys_schema = T.StructType([T.StructField("station_id", T.LongType()), schema])
    for ids in (ids_before, ids_all):
        existing = wh.read("station_keys", keys_schema)
        wh.write("station_keys", assign_surrogate_keys(existing, ids, ["station_id"], "station_sk"),
                 keys_schema)
    return wh.read("station_keys", keys_schema)


# ------------------------------------------------------------------ load jobs and warehouse

def load_countries(spark, landing_dir):
    return built_dimensions(spark, landing_dir).read("config_country")


def load_localities(spark, landing_dir):
    return built_dimensions(spark, landing_dir).read("dim_locality")


def load_stations(spark, landing_dir):
    st = _stations_named(built_dimensions(spark, landing_dir))
    return st.select("station_sk", "station_id", "station_name", "provider_name", "latitude",
                     "longitude", "locality_name")


def load_measurements(spark, landing_dir):
    return _facts(built_warehouse(spark, landing_dir)).select(*FACT_COLUMNS)


def warehouse_refresh(spark, landing_dir, as_of=R.AS_OF):
    """The whole refresh into a new warehouse; the committed status per request."""
    return J.warehouse_refresh(landing(spark, landing_dir), fresh_warehouse(spark, "refresh"),
                               as_of)


def watermark_seed(spark, landing_dir):
    """The stored watermarks of a warehouse that has stations but no readings yet."""
    return _watermarks_by_id(built_dimensions(spark, landing_dir)).select(
        "station_id", "parameter_id", "last_updated_at")


def _watermarks_by_id(wh: Warehouse) -> DataFrame:
    return (wh.read(J.WATERMARKS).join(wh.read("dim_station").select("station_sk", "station_id"),
                                       "station_sk")
            .join(wh.read("config_parameter_to_monitor").select("parameter_sk", "parameter_id"),
                  "parameter_sk"))


def watermark_advance(spark, landing_dir):
    return _watermarks_by_id(built_warehouse(spark, landing_dir)).select(
        "station_id", "parameter_id", "last_updated_at")


def batch_high_water(spark, landing_dir):
    facts = _facts(built_warehouse(spark, landing_dir)).join(
        built_warehouse(spark, landing_dir).read("config_parameter_to_monitor").select(
            F.col("parameter_name").alias("parameter"), "parameter_id"), "parameter")
    return facts.groupBy("station_id", "parameter_id").agg(
        F.max("measurement_timestamp").alias("max_timestamp"), F.count("*").alias("rows"))


def _early_watermarks(spark, landing_dir, cut=CUT_READINGS):
    """Built dimensions, monitored sensors of loaded stations, and watermarks as of the cut."""
    wh = built_warehouse(spark, landing_dir)
    land = landing(spark, landing_dir).landed_before(cut)
    stations, config = wh.read("dim_station"), wh.read("config_parameter_to_monitor")
    rd = reading_step(land, stations, config)
    hw = W.batch_high_water(rd.batch)
    seeded = W.seed_watermarks(stations, config, wh.empty(WAREHOUSE[J.WATERMARKS]))
    marks = W.advance_watermarks(seeded, hw)
    lookup = W.watermark_lookup(rd.sensors, marks)
    return lookup.select("station_id", "sensor_id", "parameter_id", "last_updated_at",
                         "first_load")


def watermark_lookup(spark, landing_dir, cut=CUT_READINGS):
    return _early_watermarks(spark, landing_dir, cut)


def fetch_windows(spark, landing_dir, as_of=CUT_READINGS):
    return W.fetch_windows(_early_watermarks(spark, landing_dir, as_of), as_of).select(
        "station_id", "sensor_id", "parameter_id", "range_start", "range_end")


def window_range_join(spark, landing_dir, as_of=CUT_READINGS):
    """Valid readings inside their own sensor's request range."""
    windows = fetch_windows(spark, landing_dir, as_of)
    flat = _all_candidates(landing(spark, landing_dir))
    return W.in_windows(flat, windows).select(
        "sensor_id", "fetched_at", "page", "pos", "station_id", "parameter",
        "measurement_timestamp", "value")


def _loaded_readings(spark, landing_dir, land: Landing | None = None):
    wh = built_warehouse(spark, landing_dir)
    land = land or landing(spark, landing_dir)
    return reading_step(land, wh.read("dim_station"), wh.read("config_parameter_to_monitor"))


def late_rows_skipped(spark, landing_dir):
    rd = _loaded_readings(spark, landing_dir)
    return M.with_lag(rd.late)


def batch_key_dedup(spark, landing_dir, day="2024-07-08"):
    """Readings of one landing day collapsed to the last one per fact key."""
    rd = _loaded_readings(spark, landing_dir)
    start = instant_lit(f"{day}T00:00:00Z")
    one_day = rd.valid.where((F.col("fetched_at") >= start)
                             & (F.col("fetched_at") < start + F.expr("INTERVAL 1 DAY")))
    win = M.key_winners(one_day, with_duplicates=True)
    return win.select("station_id", "parameter", "measurement_timestamp", "value", "duplicates")


def unit_mismatch_counts(spark, landing_dir):
    """Mismatched-unit sensors of loaded stations and the facts their readings won."""
    rd = _loaded_readings(spark, landing_dir)
    bad = rd.sensors.where("unit_mismatch")
    facts = rd.batch.groupBy("station_id", "sensor_id").agg(F.count("*").alias("_facts"))
    j = bad.join(facts, ["station_id", "sensor_id"], "left")
    return j.groupBy("parameter_name", "sensor_unit").agg(
        F.count("*").alias("sensors"), F.coalesce(F.sum("_facts"), F.lit(0)).cast("long")
        .alias("facts"))


def station_load_status(spark, landing_dir):
    """Per loaded station: monitored sensors, success, facts, rejected readings, unit mismatches."""
    wh = built_warehouse(spark, landing_dir)
    land = landing(spark, landing_dir)
    stations = wh.read("dim_station").select("station_id", "station_sk")
    sensors = loaded_sensors(land, wh.read("dim_station"), wh.read("config_parameter_to_monitor"))
    per_sensor = sensors.groupBy("station_id").agg(
        F.count("*").alias("sensors"), F.count_if("unit_mismatch").alias("unit_mismatches"))
    rejects = (wh.read_quarantine()
               .join(sensors.select("sensor_id", "station_id"), "sensor_id")
               .groupBy("station_id").agg(F.count("*").alias("rejected")))
    loaded = wh.read_facts().groupBy("station_sk").agg(F.count("*").alias("loaded"))
    out = (stations.join(per_sensor, "station_id", "left").join(rejects, "station_id", "left")
           .join(loaded, "station_sk", "left"))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")
    return out.select("station_id", z("sensors").alias("sensors"),
                      (z("sensors") > 0).alias("ok"), z("loaded").alias("loaded"),
                      z("rejected").alias("rejected"), z("unit_mismatches").alias("unit_mismatches"))


def overlap_reload(spark, landing_dir, cut=CUT_READINGS):
    """Readings before the cut, then from it on, as two loads into one warehouse."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "overlap_reload")
    J.refresh_dimensions(land, wh)
    J.load_measurements(land.landed_before(cut), wh)
    J.load_measurements(land.landed_from(cut), wh)
    return _facts(wh).select(*FACT_COLUMNS)


def load_recovery_replay(spark, landing_dir, cut=CUT_READINGS):
    """A load that stops after its fact write, then a rerun over all rows that finishes it."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "recovery")
    J.refresh_dimensions(land, wh)
    J.load_measurements(land.landed_before(cut), wh, stop_after="facts")
    J.load_measurements(land, wh)
    return _facts(wh).select(*FACT_COLUMNS)


TRACKED = ["config_country", "dim_locality", "dim_station", "fact_air_quality_measurement",
           "ctrl_parameter_high_watermark"]
_TRACKED_KEYS = {"config_country": ["country_id"], "dim_locality": ["locality_name"],
                 "dim_station": ["station_id"],
                 "fact_air_quality_measurement": ["station_sk", "parameter",
                                                  "measurement_timestamp"],
                 "ctrl_parameter_high_watermark": ["station_sk", "parameter_sk"]}


def _snapshot(wh: Warehouse, name: str) -> DataFrame:
    cols = WAREHOUSE[name].fieldNames()
    df = wh.read_facts() if name == "fact_air_quality_measurement" else wh.read(name)
    return df.select(*cols)


def table_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Rows inserted, updated (any column) and deleted between two versions of a table."""
    cols = [c for c in before.columns if c not in key]
    b = before.select(*key, F.struct(*cols).alias("_b"))
    a = after.select(*key, F.struct(*cols).alias("_a"))
    j = b.join(a, key, "full_outer")
    return j.agg(F.count_if(F.col("_b").isNull()).alias("inserted"),
                 F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()
                            & ~F.col("_a").eqNullSafe(F.col("_b"))).alias("updated"),
                 F.count_if(F.col("_a").isNull()).alias("deleted"))


def noop_replay(spark, landing_dir, as_of=R.AS_OF):
    """Refresh twice over the same input and count what the second run changed."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "noop_replay")
    J.warehouse_refresh(land, wh, as_of)
    before = {t: _snapshot(wh, t).checkpoint() for t in TRACKED}
    J.warehouse_refresh(land, wh, as_of)
    parts = [table_changes(before[t], _snapshot(wh, t), _TRACKED_KEYS[t])
             .withColumn("table_name", F.lit(t)) for t in TRACKED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "inserted", "updated", "deleted")


def _landing_months(land: Landing) -> list[str]:
    """First days of the UTC months in which readings landed, in order."""
    months = land.measurement_records.select(F.date_trunc("month", "fetched_at").alias("m"))
    return [f"{r.m}" for r in months.distinct().orderBy("m").select(
        F.date_format("m", "yyyy-MM-dd").alias("m")).collect()]


def _month_landing(land: Landing, month: str) -> Landing:
    """Readings landed in one month, as a range that the scan can skip files by."""
    start = instant_lit(f"{month}T00:00:00Z")
    return land.with_tables(measurement_records=land.measurement_records.where(
        (F.col("fetched_at") >= start)
        & (F.col("fetched_at") < start + F.expr("INTERVAL 1 MONTH"))))


def multi_run_incremental(spark, landing_dir):
    """Replay the landing history as monthly loads; what each inserted, updated and skipped."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "monthly")
    J.refresh_dimensions(land, wh)
    rows = []
    for month in _landing_months(land):
        run = J.load_measurements(_month_landing(land, month), wh, count_late=True)
        ch = run.changes.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in
                               ("inserted", "updated", "unchanged")]).first()
        rows.append((month[:7], *ch, run.skipped_late))
    schema = ("month string, inserted bigint, updated bigint, unchanged bigint, "
              "skipped_late bigint")
    summary = spark.createDataFrame(rows, schema)
    return wh.write("run_summary", summary, summary.schema)


def load_run_log(spark, landing_dir):
    """Monthly loads, the last of which stops before its watermarks, as operators see them."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "run_log")
    J.refresh_dimensions(land, wh)
    months, rows = _landing_months(land), []
    for month in months:
        run = J.load_measurements(_month_landing(land, month), wh,
                                  stop_after="facts" if month == months[-1] else None)
        rows.append((month[:7], run.run))
    log = J.run_log(wh, spark.createDataFrame(rows, "month string, run string"))
    return wh.write("load_run_log", log.drop("run"))


def late_backfill(spark, landing_dir):
    """A full load, then its late readings; every fact they add or change."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "late_backfill")
    J.refresh_dimensions(land, wh)
    J.load_measurements(land, wh)
    stations = wh.read("dim_station").select("station_sk", "station_id")
    return J.backfill_late(land, wh).join(stations, "station_sk").select(
        "station_id", "parameter", "measurement_timestamp", "old_value", "value")


def daily_summary_refresh(spark, landing_dir, cut=CUT_READINGS):
    """Daily summaries after two loads, the second refreshing only the days it changed."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "daily_summary")
    J.refresh_dimensions(land, wh)
    first = None
    for part in (land.landed_before(cut), land.landed_from(cut)):
        run = J.load_measurements(part, wh)
        SM.refresh_summaries(wh)
        first = first or int(run.run[3:])
    stations = wh.read("dim_station").select("station_sk", "station_id")
    return SM.stored_summaries(wh).join(stations, "station_sk").select(
        "station_id", "parameter", F.col("measurement_date").alias("day"), "readings", "hours",
        "mean_value", "min_value", "max_value", (F.col("refresh") > first).alias("refreshed"))


def percentiles_any_range(spark, landing_dir, ranges=None):
    """Median and 95th percentile per locality: for every month and year, or the given ranges of days."""
    wh = built_warehouse(spark, landing_dir)
    days = SM.calendar_ranges() if ranges is None else SM.listed_ranges(ranges)
    return SM.percentiles(SM.store_sketches(wh), R.dimensions(wh.read("dim_station"), wh.read("dim_locality")), days)


def station_history_asof(spark, landing_dir):
    """Every fact with the name, provider and position that its station had at the time."""
    wh = built_warehouse(spark, landing_dir)
    history = wh.write("station_history", P.station_history(ST.counting(wh.read("requested_landings"))))
    return P.as_of(_facts(wh).drop("station_name", "provider_name", "latitude", "longitude"), history).select(
        "station_id", "parameter", "measurement_timestamp", "value", "listed_at", *P.LISTED)


def nearby_stations(spark, landing_dir, k=5):
    """The nearest other stations of every station, which can stand in for it."""
    return P.nearest(station_current_state(spark, landing_dir), k, fresh_warehouse(spark, "nearby").write)


def locality_rekey(spark, landing_dir):
    """Localities rebuilt with one row per place; each station's old and new place."""
    return P.rekey_localities(built_dimensions(spark, landing_dir))


def load_reconciliation(spark, landing_dir):
    """Every landed reading per landing month and outcome, from loaded to not monitored."""
    land = landing(spark, landing_dir)
    wh = built_dimensions(spark, landing_dir)
    config = wh.read("config_parameter_to_monitor")
    checked = wh.write("checked_readings", M.with_checks(land.measurement_records))
    return H.reading_outcomes(checked, S.monitored_sensors(land.distinct("location_details"), config),
                              loaded_sensors(land, wh.read("dim_station"), config))


def reading_gaps(spark, landing_dir, as_of=R.AS_OF, hours=2):
    """Stretches in which a loaded station reported nothing for a pollutant."""
    return H.reading_gaps(_facts(built_warehouse(spark, landing_dir)), as_of, hours)


def network_outages(spark, landing_dir, as_of=R.AS_OF, hours=2):
    """Per provider, pollutant and day: the most stations that were silent at the same time."""
    wh = built_warehouse(spark, landing_dir)
    facts = _facts(wh)
    gaps = fresh_warehouse(spark, "outages").write("reading_gaps", H.reading_gaps(facts, as_of, hours))
    return SE.network_outages(gaps, facts, wh.read("dim_station"), as_of)


def hourly_series(spark, landing_dir):
    """Gapless hourly values per station and pollutant, measured or interpolated."""
    return SE.hourly(_facts(built_warehouse(spark, landing_dir)))


def level_shifts(spark, landing_dir, least=SE.LEVEL_READINGS):
    """When each station's readings of a pollutant changed level most."""
    return SE.level_shifts(_facts(built_warehouse(spark, landing_dir)), least)


def quarantine_summary(spark, landing_dir):
    """Rejected readings and station records per reason and landing day."""
    land = landing(spark, landing_dir)
    # Copies have the same reason, so they are dropped once only the reason is left of each reading.
    checked = M.with_checks(land.measurement_records).select(*M.READING_POSITION, "reason").distinct()
    readings = checked.select("fetched_at", F.array_compact(F.array("reason")).alias("reasons"))
    stations = ST.station_flatten(land.distinct("location_records")).withColumn(
        "reasons", broken_rules(ST.station_rules()))
    return H.reasons_per_day("readings", readings).unionByName(
        H.reasons_per_day("stations", stations))


def request_rejects(spark, landing_dir):
    """Requests that the warehouse can't hold, with every reason, written to quarantine."""
    land = landing(spark, landing_dir)
    out = H.request_rejects(C.country_match(land.report_scopes, land.distinct("country_catalog")))
    return fresh_warehouse(spark, "request_quarantine").write("quarantine_requests", out)


def parameter_config_extend(spark, landing_dir, extra_config: DataFrame):
    """Refresh, add configuration rows, refresh again; the new pollutants' facts."""
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "config_extend")
    J.warehouse_refresh(land, wh)
    extended = land.with_tables(monitor_config=land.monitor_config.unionByName(extra_config))
    J.warehouse_refresh(extended, wh)
    names = [r[0] for r in extra_config.select("parameter_name").collect()]
    return _facts(wh).where(F.col("parameter").isin(names)).select(*FACT_COLUMNS)


def warehouse_init(spark, landing_dir):
    """Create the six tables empty with their declared schemas and seed the pollutants."""
    from airshed.plans.model import parameter_table
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "init")
    for name, schema in WAREHOUSE.items():
        if name == FACTS:
            wh.create_partitioned(name)
        elif not wh.has(name):
            wh.write(name, wh.empty(schema))
    wh.write("config_parameter_to_monitor",
             parameter_table(land.monitor_config, wh.read("config_parameter_to_monitor")))
    rows = [(t, f.name, type_name(f.dataType), f.nullable)
            for t, schema in WAREHOUSE.items() for f in schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, "
                                       "data_type string, nullable boolean")


def warehouse_constraint_audit(spark, landing_dir):
    """Every declared key, check and reference of the built warehouse, with its violations."""
    from airshed.plans import audit
    return audit.constraint_audit(built_warehouse(spark, landing_dir))


# ------------------------------------------------------------------ reports

def _report_inputs(spark, landing_dir):
    wh = built_warehouse(spark, landing_dir)
    return wh.read_facts(), wh.read("dim_station"), wh.read("dim_locality")


def pm25_mean_7d(spark, landing_dir, as_of=R.AS_OF):
    return R.pm25_mean_7d(*_report_inputs(spark, landing_dir), as_of=as_of)


def report_restatements(spark, landing_dir, until=R.AS_OF, parameter="pm25"):
    """Days whose seven-day mean would read differently today, as readings came late or were corrected."""
    wh = built_warehouse(spark, landing_dir)
    sensors = wh.read(J.SENSORS).where(F.col("parameter_name") == parameter)
    checked = M.with_checks(landing(spark, landing_dir).measurement_records)
    readings = fresh_warehouse(spark, "restatements").write(
        "readings", M.candidate_facts(M.monitored_readings(checked, sensors)))
    return R.restated_means(M.mark_late(readings), wh.read("dim_station"), wh.read("dim_locality"), until)


def pm25_exceedance_days(spark, landing_dir, threshold=25):
    return R.exceedance_days(*_report_inputs(spark, landing_dir), threshold=threshold)


def no2_top_station_3d(spark, landing_dir, as_of=R.AS_OF):
    return R.no2_top_station_3d(*_report_inputs(spark, landing_dir), as_of=as_of)


def station_rank(spark, landing_dir, parameter="no2"):
    return R.station_rank(*_report_inputs(spark, landing_dir), parameter=parameter)


def top_rank_with_ties(spark, landing_dir, k=3):
    return R.top_rank_with_ties(*_report_inputs(spark, landing_dir), parameter="pm25", k=k)


def insights_report(spark, landing_dir, as_of=R.AS_OF):
    """Report lines for every request, committed as the report lines table."""
    f, s, loc = _report_inputs(spark, landing_dir)
    lines = R.insights_report(landing(spark, landing_dir).report_scopes,
                              R.pm25_mean_7d(f, s, loc, as_of), R.exceedance_days(f, s, loc),
                              R.no2_top_station_3d(f, s, loc, as_of))
    wh = fresh_warehouse(spark, "report_lines")
    return wh.write("report_lines", lines, J.REPORT_LINES)


def snowflake_join(spark, landing_dir):
    wh = built_warehouse(spark, landing_dir)
    j = R.snowflake_join(wh.read_facts(), wh.read("dim_station"), wh.read("dim_locality"))
    return j.select(*FACT_COLUMNS, "station_name", "locality_name", "country_name")


def scope_filter(spark, landing_dir):
    wh = built_warehouse(spark, landing_dir)
    j = R.snowflake_join(wh.read_facts(), wh.read("dim_station"), wh.read("dim_locality"))
    return R.scope_filter(j, landing(spark, landing_dir).report_scopes)


def distinct_days(spark, landing_dir):
    return R.distinct_days(R.snowflake_join(*_report_inputs(spark, landing_dir)))


def grouped_mean(spark, landing_dir):
    return R.grouped_mean(_facts(built_warehouse(spark, landing_dir)))


def ordered_day_list(spark, landing_dir):
    return R.ordered_day_list(_facts(built_warehouse(spark, landing_dir)))


def first_row(spark, landing_dir):
    return R.first_row(_facts(built_warehouse(spark, landing_dir)))


def threshold_filter(spark, landing_dir, threshold=25):
    facts = _facts(built_warehouse(spark, landing_dir))
    return (R.since(facts, "pm25", None).where(F.col("value") > F.lit(threshold))
            .select(*FACT_COLUMNS))


def trailing_window_filter(spark, landing_dir, parameter="no2", days=3, as_of=R.AS_OF):
    facts = _facts(built_warehouse(spark, landing_dir))
    return R.trailing(facts, parameter, days, as_of).select(*FACT_COLUMNS)


def approx_station_median(spark, landing_dir):
    """Approximate median and 95th percentile per station and pollutant (rank error 0.01%)."""
    facts = _facts(built_warehouse(spark, landing_dir))
    v = F.col("value").cast("double")
    return facts.groupBy("station_id", "parameter").agg(
        F.count("*").alias("n"),
        F.percentile_approx(v, 0.5, 10000).alias("p50"),
        F.percentile_approx(v, 0.95, 10000).alias("p95"))



# ------------------------------------------------------------------ streams

def stream_incremental_load(spark, landing_dir, files_per_batch=None):
    """Stream the landed readings into a new warehouse; the resulting facts."""
    from airshed.streaming import loads
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "stream_load")
    J.refresh_dimensions(land, wh)
    loads.stream_facts(land, wh, files_per_batch=files_per_batch)
    return _facts(wh).select(*FACT_COLUMNS)


def stream_pm25_exceedance_days(spark, landing_dir, files_per_batch=None):
    """The exceedance-day report kept current by the reading stream."""
    from airshed.streaming import loads
    land = landing(spark, landing_dir)
    wh = fresh_warehouse(spark, "stream_exceedance")
    J.refresh_dimensions(land, wh)
    loads.stream_facts(land, wh, on_batch=loads.exceedance_updater(wh),
                       files_per_batch=files_per_batch)
    if not wh.has(loads.EXCEED_DAYS):
        return R.exceedance_days(wh.read_facts().limit(0), wh.read("dim_station"),
                                 wh.read("dim_locality"))
    return loads.exceedance_report(wh.read(loads.EXCEED_DAYS))


def stream_rejects_quarantine(spark, landing_dir, files_per_batch=None):
    from airshed.streaming import loads
    return loads.stream_quarantine(landing(spark, landing_dir),
                                   fresh_warehouse(spark, "stream_quarantine"), files_per_batch)


def silence_alerts(spark, landing_dir, hours=24, files_per_batch=None):
    """Every silence of a sensor that the stream of landed readings shows."""
    from airshed.streaming import silence
    return silence.stream_silences(landing(spark, landing_dir), fresh_warehouse(spark, "silences"),
                                   hours, files_per_batch)


def stream_sensor_high_water(spark, landing_dir, files_per_batch=None):
    from airshed.streaming import loads
    return loads.stream_sensor_high_water(landing(spark, landing_dir),
                                          fresh_warehouse(spark, "stream_high_water"),
                                          files_per_batch)
