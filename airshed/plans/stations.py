"""Stations: flatten listings, check constraints, keep the station dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.keys import assign_surrogate_keys
from airshed.operators.latest import first_per_key, last_per_key
from airshed.operators.merge import upsert
from airshed.operators.quality import broken_rules, out_of_range, split_by_rules, too_long
from airshed.plans.localities import SCOPE_KEY, matched_records

LANDING_POSITION = ["country_id", "fetched_at", "page", "pos"]
STATION_COLUMNS = ["station_id", "station_name", "provider_name", "latitude", "longitude"]


def station_flatten(records: DataFrame) -> DataFrame:
    """Flat station columns from the nested payload, keeping the landing position."""
    return records.select(
        *LANDING_POSITION, "station_id", F.col("name").alias("station_name"),
        F.col("provider.name").alias("provider_name"),
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"), "locality")


def station_rules():
    """Column constraints of the station table, in reporting order."""
    return [
        ("null_station_id", F.col("station_id").isNull()),
        ("null_name", F.col("station_name").isNull()),
        ("name_too_long", too_long("station_name", 300)),
        ("provider_too_long", too_long("provider_name", 200)),
        ("latitude_out_of_range", out_of_range("latitude", -90.0, 90.0)),
        ("longitude_out_of_range", out_of_range("longitude", -180.0, 180.0)),
    ]


def check_stations(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing landings, failing landings with ``reasons``)."""
    return split_by_rules(flat, station_rules())


def latest_landing(flat: DataFrame) -> DataFrame:
    """Per station, its row from the latest landing (fetched_at, then page, pos)."""
    return last_per_key(flat, ["station_id"], ["fetched_at", "page", "pos"])


def requested_landings(scopes: DataFrame, records: DataFrame) -> DataFrame:
    """Flat landings that some request asks for, with the station rules that each breaks."""
    return matched_records(scopes, station_flatten(records)).withColumn(
        "reasons", broken_rules(station_rules()))


def counting(matched: DataFrame) -> DataFrame:
    """Requested landings that pass the checks; only these shape the station table."""
    return matched.where(F.size("reasons") == 0)


def station_rows(scopes: DataFrame, matched: DataFrame, localities: DataFrame) -> DataFrame:
    """Stations with a counting landing, their latest attributes and first locality.

    The locality is that of the earliest request (requested_at, then request_id)
    matching any counting landing of the station.
    """
    landings = counting(matched)
    attrs = latest_landing(landings).select(*STATION_COLUMNS)
    home = first_scopes(scopes, landings).join(
        localities.select(F.col("locality_name").alias("locality_text"), "locality_sk"),
        "locality_text")
    return attrs.join(home.select("station_id", "locality_sk"), "station_id")


def first_scopes(scopes: DataFrame, landings: DataFrame) -> DataFrame:
    """Each station's earliest matching request: its text and the match key that it asked for."""
    order = [("requested_at", True), ("request_id", True)]
    first = first_per_key(scopes, SCOPE_KEY, order, keep=["requested_at", "request_id", "locality_text"])
    per_key = landings.select("station_id", *SCOPE_KEY).distinct().join(first, SCOPE_KEY)
    return first_per_key(per_key, ["station_id"], order, keep=["locality_text", *SCOPE_KEY])


def load_stations(scopes: DataFrame, matched: DataFrame, localities: DataFrame,
                  existing: DataFrame) -> DataFrame:
    """Upsert on station_id: name, provider and coordinates change, the locality never does."""
    src = station_rows(scopes, matched, localities)
    merged = upsert(existing.drop("station_sk"), src, ["station_id"],
                    ["station_name", "provider_name", "latitude", "longitude"])
    keyed = assign_surrogate_keys(existing, merged, ["station_id"], "station_sk")
    return keyed.select(*existing.columns)


def station_current_state(records: DataFrame) -> DataFrame:
    """Every landed station's latest passing listing and its number of passing landings."""
    ok, _ = check_stations(station_flatten(records))
    latest = latest_landing(ok)
    counts = ok.groupBy("station_id").agg(F.countDistinct("fetched_at").alias("landings"))
    return latest.join(counts, "station_id").select(
        "station_id", "country_id", "station_name", "provider_name", "latitude", "longitude",
        "locality", "landings")
