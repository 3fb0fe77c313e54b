"""Stations over time and in space: their history, their neighbours, and the places they belong to."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.keys import assign_surrogate_keys
from airshed.operators.latest import first_per_key, last_per_key
from airshed.plans import localities as L
from airshed.plans import stations as ST
from airshed.schemas import WAREHOUSE
from airshed.warehouse import Warehouse

LISTED = ["station_name", "provider_name", "latitude", "longitude"]


# ------------------------------------------------------------------ history

def station_history(landings: DataFrame) -> DataFrame:
    """One row per station and landing time, valid from then to the next landing.

    ``landings`` are those that count for the station table. The first row is valid from the
    beginning of time and the last has no end, so the periods of a station cover all instants
    and never overlap.
    """
    rows = last_per_key(landings, ["station_id", "fetched_at"], ["page", "pos", "country_id"], keep=LISTED)
    order = Window.partitionBy("station_id").orderBy("fetched_at")
    return rows.select(
        "station_id", F.col("fetched_at").alias("listed_at"), *LISTED,
        F.when(F.row_number().over(order) > 1, F.col("fetched_at")).alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"))


def as_of(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact with the listing that was valid at its instant.

    Which periods touch which day is found for each station and day with facts, not for each
    fact. A fact then meets the periods of its own day, nearly always a single one, and never
    its station's whole history.
    """
    day = ["station_id", "measurement_date"]
    start = F.col("measurement_date").cast("timestamp")
    touching = ((F.col("valid_from").isNull() | (F.col("valid_from") < start + F.expr("INTERVAL 1 DAY")))
                & (F.col("valid_to").isNull() | (F.col("valid_to") > start)))
    days = facts.select(*day).distinct().join(history, "station_id").where(touching)
    now = F.col("measurement_timestamp")
    valid = ((F.col("valid_from").isNull() | (F.col("valid_from") <= now))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))
    return facts.join(days, day).where(valid)


# ------------------------------------------------------------------ neighbours

EARTH_KM = 6371.0088
#: Edges of the grid's cubes in earth radii, from 600 m to more than the whole earth.
EDGES = [1e-4 * 8 ** k for k in range(6)]


def _cell(c: Column, edge: float) -> Column:
    return F.floor(c / F.lit(edge))


def nearest(stations: DataFrame, k: int, save) -> DataFrame:
    """The ``k`` nearest other stations of each: ``station_id, position, neighbour_id, km``.

    Positions on the globe become points in space, where neither the date line nor the poles
    are special. Each point looks at the cubes around its own; points that lack neighbours within
    one cube's edge try again with larger cubes. Stations at one position search once, and only
    the k + 1 smallest ids of a position can be anyone's neighbours, so crowded places don't
    multiply. ``save(name, df) -> df`` stores what the next grid reads.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = stations.where("latitude is not null and longitude is not null").select(
        "station_id", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    # Rounded to less than a millimetre, as -180 and 180 degrees give the same place.
    xyz = ["x", "y", "z"]
    placed = placed.select("station_id", *[(F.round(F.col(c), 11) + F.lit(0.0)).alias(c) for c in xyz])
    placed = save("placed", placed.withColumn("place", F.xxhash64(*xyz)))
    rank = F.row_number().over(Window.partitionBy("place").orderBy("station_id"))
    known = save("known", placed.withColumn("_n", rank).where(F.col("_n") <= k + 1).drop("_n"))
    open_, found = known.select("place", *xyz).distinct(), None
    for step, edge in enumerate(EDGES):
        around = F.explode(F.array(*[F.struct(*[F.lit(d).alias(f"d{c}") for c, d in zip(xyz, (i // 9 - 1, i // 3 % 3 - 1, i % 3 - 1))])
                                     for i in range(27)])).alias("d")
        asks = open_.select("place", *[F.col(c).alias(f"q{c}") for c in xyz], around).select(
            "place", *[f"q{c}" for c in xyz], *[(_cell(F.col(f"q{c}"), edge) + F.col(f"d.d{c}")).alias(f"c{c}") for c in xyz])
        there = known.select(F.col("station_id").alias("neighbour_id"), *xyz, *[_cell(F.col(c), edge).alias(f"c{c}") for c in xyz])
        chord = F.sqrt(sum((F.col(c) - F.col(f"q{c}")) * (F.col(c) - F.col(f"q{c}")) for c in xyz))
        km = F.round(2 * EARTH_KM * F.asin(F.least(F.lit(1.0), chord / 2)), 3)
        near = asks.join(there, [f"c{c}" for c in xyz]).select("place", "neighbour_id", km.alias("km"))
        order = Window.partitionBy("place").orderBy("km", "neighbour_id")
        near = near.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
        last = step == len(EDGES) - 1
        # Whatever lies within one edge has been seen; a metre is left for the rounding.
        whole = F.lit(last) | ((F.count("*").over(Window.partitionBy("place")) > k)
                               & (F.max("km").over(Window.partitionBy("place")) < edge * EARTH_KM - 0.001))
        near = save(f"near_{step}", near.withColumn("_whole", whole))
        done = near.where("_whole").select("place", "neighbour_id", "km")
        found = done if found is None else found.unionByName(done)
        open_ = open_.join(done.select("place"), "place", "left_anti")
        if not last and math.isfinite(edge) and open_.isEmpty():
            break
    others = placed.select("station_id", "place").join(found, "place").where("station_id <> neighbour_id")
    position = F.row_number().over(Window.partitionBy("station_id").orderBy("km", "neighbour_id"))
    return others.select("station_id", position.alias("position"), "neighbour_id", "km").where(F.col("position") <= k)


# ------------------------------------------------------------------ places

def rekey_localities(wh: Warehouse) -> DataFrame:
    """Give each place a locality of its own and move the stations there; what changed, by station.

    A place is a country and a locality text, without regard to case. Its latest request names
    it. Stations keep their keys, so facts and watermarks stay valid, and a repeat changes nothing.
    """
    scopes, matched = wh.read("request_scopes"), wh.read("requested_landings")
    old, stations = wh.read("dim_locality"), wh.read("dim_station")
    places = first_per_key(L.loading_scopes(scopes, matched), L.SCOPE_KEY,
                           [("requested_at", False), ("request_id", False)],
                           keep=["locality_text", "country_code", "country_name"]
                           ).withColumnRenamed("locality_text", "locality_name")
    places = wh.write("places", assign_surrogate_keys(old, places, ["locality_name", "country_code"], "locality_sk"))
    home = ST.first_scopes(scopes, ST.counting(matched)).join(places, L.SCOPE_KEY).select(
        "station_id", F.col("locality_sk").alias("_place"), F.col("locality_name").alias("locality"),
        "country_code", F.col("country_name").alias("country"))
    before = old.select("locality_sk", F.col("locality_name").alias("old_locality"),
                        F.col("country_name").alias("old_country"))
    moved = wh.write("station_places", stations.join(before, "locality_sk").join(home, "station_id"))
    columns = WAREHOUSE["dim_station"].fieldNames()
    wh.write("dim_locality", places.select(*old.columns))
    wh.write("dim_station", stations.join(moved.select("station_id", "_place"), "station_id", "left").withColumn(
        "locality_sk", F.coalesce("_place", "locality_sk")).select(*columns))
    return moved.select("station_id", "old_locality", "old_country", "locality", "country_code", "country")
