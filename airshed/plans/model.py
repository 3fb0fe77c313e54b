"""The warehouse as one set of steps, which the load jobs run.

``dimension_step`` takes the stored state (empty tables for a first load) and the
landed tables and commits each new table before the next step reads it.
``reading_step`` plans the facts of a first load; ``airshed.plans.jobs`` loads them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.keys import assign_surrogate_keys
from airshed.plans import countries as C
from airshed.plans import localities as L
from airshed.plans import measurements as M
from airshed.plans import sensors as S
from airshed.plans import stations as ST
from airshed.sources.landed import Landing


def parameter_table(config: DataFrame, existing: DataFrame) -> DataFrame:
    """Configured pollutants with stable keys; a new configuration row is added."""
    cfg = config.dropDuplicates(["parameter_id"])
    new = cfg.join(existing.select("parameter_id"), "parameter_id", "left_anti")
    keyed = assign_surrogate_keys(existing, new, ["parameter_id"], "parameter_sk")
    return existing.unionByName(keyed.select(*existing.columns))


@dataclass
class Dimensions:
    match: DataFrame
    scopes: DataFrame
    matched: DataFrame
    stations: DataFrame
    config: DataFrame


def dimension_step(landing: Landing, state: dict[str, DataFrame], commit) -> Dimensions:
    """Countries, localities and stations for all requests.

    ``commit(name, df) -> df`` stores each table before the next reads it. Station
    listings are matched to the requests once, and all that follows reads the matches.
    """
    config = commit("config_parameter_to_monitor",
                    parameter_table(landing.monitor_config, state["config_parameter_to_monitor"]))
    match = commit("request_countries",
                   C.country_match(landing.report_scopes, landing.distinct("country_catalog")))
    commit("config_country", C.load_countries(match, state["config_country"]))
    scopes = commit("request_scopes", L.scope_keys(match))
    matched = commit("requested_landings",
                     ST.requested_landings(scopes, landing.distinct("location_records")))
    localities = commit("dim_locality", L.load_localities(scopes, matched, state["dim_locality"]))
    stations = commit("dim_station",
                      ST.load_stations(scopes, matched, localities, state["dim_station"]))
    return Dimensions(match, scopes, matched, stations, config)


@dataclass
class Readings:
    sensors: DataFrame
    valid: DataFrame
    batch: DataFrame
    late: DataFrame | None = None


def loaded_sensors(landing: Landing, stations: DataFrame, config: DataFrame) -> DataFrame:
    """Monitored sensors of loaded stations, with station and pollutant keys."""
    sensors = S.monitored_sensors(landing.distinct("location_details"), config)
    return (sensors.join(stations.select("station_id", "station_sk"), "station_id")
            .join(config.select("parameter_id", "parameter_sk"), "parameter_id"))


def reading_step(landing: Landing, stations: DataFrame, config: DataFrame,
                 skip_late: bool = True) -> Readings:
    """The facts that a first load of the landed readings gives, as a lazy plan.

    Without ``skip_late`` every valid reading counts (a stream's semantics).
    """
    sensors = loaded_sensors(landing, stations, config)
    valid = M.candidate_facts(M.monitored_readings(M.with_checks(landing.measurement_records), sensors))
    if not skip_late:
        return Readings(sensors, valid, M.key_winners(valid))
    marked = M.mark_late(valid)
    return Readings(sensors, valid, M.key_winners(marked.where(~F.col("late"))),
                    marked.where(F.col("late")))
