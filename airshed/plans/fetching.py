"""Fetch responses from the web service, land them, and load what they hold.

Four kinds of response are asked for in turn, each from what the one before led to:
the country catalogue, the station listings of requested countries, the sensor lists
of loaded stations, and the readings of their monitored sensors since the watermark.
Every run stores its raw pages and the tables parsed from them in a folder of its own,
so a load reads only what its run fetched, and a stopped run can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.times import instant_lit
from airshed.plans import countries as C
from airshed.plans import jobs as J
from airshed.plans import measurements as M
from airshed.plans import stations as ST
from airshed.plans import watermarks as W
from airshed.schemas import (COUNTRY_RECORD, LANDED, LOCATION_RECORD, MEASUREMENT_RECORD,
                             SENSOR_ENTRY)
from airshed.sources.fetch import PAGES, fetch_pages
from airshed.sources.json_scan import parse_results
from airshed.sources.landed import Landing
from airshed.warehouse import Warehouse

# Per landed table: the record its responses hold, and the columns taken from the request.
RESPONSES = {
    "country_catalog": (COUNTRY_RECORD, {}),
    "location_records": (LOCATION_RECORD, {"station_id": "id",
                                           "country_id": "CAST(request_id AS BIGINT)"}),
    "location_details": (T.StructType([T.StructField("sensors", T.ArrayType(SENSOR_ENTRY))]),
                         {"station_id": "CAST(request_id AS BIGINT)"}),
    "measurement_records": (MEASUREMENT_RECORD, {"sensor_id": "CAST(request_id AS BIGINT)"}),
}


@dataclass
class Fetched:
    """What one run fetched; ``failed`` holds the requests that got no answer."""

    folder: str
    landing: Landing
    windows: DataFrame
    owing: DataFrame
    failed: DataFrame


def land_pages(pages: DataFrame, table: str, as_of) -> DataFrame:
    """Raw pages as rows of a landed table; failed requests have none."""
    record, asked = RESPONSES[table]
    good = pages.where(F.col("error").isNull()).withColumn("fetched_at", instant_lit(as_of))
    rows = parse_results(good, "body", record, ["request_id", "fetched_at", "page"])
    return rows.withColumns({name: F.expr(source) for name, source in asked.items()}).select(
        *LANDED[table].fieldNames())


def raw_pages(landing: Landing, folder: str) -> DataFrame:
    """The stored pages of one fetch, with the landed table each belongs to."""
    parts = [landing.spark.read.schema(PAGES).parquet(f"{folder}/raw/{table}")
             .select(F.lit(table).alias("landed_table"), "*") for table in RESPONSES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def _requests(of: DataFrame, request_id: str, path: str, **params: str) -> DataFrame:
    """One request per row; ``path`` and ``params`` are SQL expressions over it."""
    given = F.to_json(F.struct(*[F.expr(e).alias(name) for name, e in params.items()]))
    return of.select(F.expr(request_id).cast("string").alias("request_id"),
                     F.expr(path).alias("path"), (given if params else F.lit("{}")).alias("params"))


def _failed(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("error").isNotNull())


def _stored_countries(wh: Warehouse, as_of) -> DataFrame:
    """The stored countries as a catalogue, for runs in which the service gives none."""
    return wh.read("config_country").select(
        F.col("country_id").alias("id"), F.col("country_code").alias("code"), F.col("country_name").alias("name"),
        instant_lit(as_of).alias("fetched_at"), F.lit(1).alias("page"), F.col("country_sk").alias("pos"))


def _owing(windows: DataFrame, pages: DataFrame) -> DataFrame:
    """Stations and pollutants of which a sensor did not answer.

    A watermark covers all sensors of its station and pollutant, so it must not pass
    readings that one of them still owes; the next run asks for all of them again.
    """
    failed = _failed(pages).select(F.col("request_id").cast("long").alias("sensor_id"))
    return windows.join(failed, "sensor_id", "left_semi").select(*M.SURROGATE_KEYS).distinct()


def fetch(landing: Landing, wh: Warehouse, transport: Callable, as_of, parallelism: int = 8,
          **retries) -> Fetched:
    """Fetch and land everything that the requests in ``landing`` need up to ``as_of``.

    ``landing`` gives the report requests and the pollutants. Countries, localities and
    stations are refreshed on the way, as they decide which readings to ask for.
    ``parallelism`` bounds the requests under way at a time; ``retries`` go to ``fetch_pages``.
    Stored countries stand in for a missing catalogue. Stations that no listing holds, or whose
    sensor list is missing, wait for the next run.
    """
    J.finish_unfinished(wh)
    folder = wh.new_fetch()

    def landed(table: str, requests: DataFrame, otherwise: DataFrame | None = None) -> DataFrame:
        raw = f"{folder}/raw/{table}"
        fetch_pages(requests, transport, parallelism=parallelism, **retries).write.parquet(raw)
        pages = landing.spark.read.schema(PAGES).parquet(raw)
        missing = otherwise is not None and not _failed(pages).isEmpty()
        rows = otherwise if missing else land_pages(pages, table, as_of)
        rows.write.parquet(f"{folder}/{table}.parquet")
        return pages

    here = Landing(landing.spark, folder, report_scopes=landing.report_scopes,
                   monitor_config=landing.monitor_config)
    landed("country_catalog", _requests(landing.spark.range(1), "'countries'", "'/v3/countries'"),
           otherwise=_stored_countries(wh, as_of))
    countries = (C.country_match(here.report_scopes, here.distinct("country_catalog"))
                 .where(F.col("error").isNull()).select("country_id").distinct())
    landed("location_records", _requests(countries, "country_id", "'/v3/locations'",
                                         countries_id="country_id"))
    dims = J.refresh_dimensions(here, wh, with_sensors=False)
    listed = ST.counting(dims.matched).select("station_id").distinct()
    landed("location_details", _requests(wh.read("dim_station").join(listed, "station_id"), "station_id",
                                         "format_string('/v3/locations/%d', station_id)"))
    lookup = W.watermark_lookup(J.refresh_sensors(here, wh), wh.read(J.WATERMARKS))
    windows = wh.write("fetch_windows", W.fetch_windows(lookup, as_of).select(
        "station_id", "parameter_id", *M.SURROGATE_KEYS, "sensor_id", "range_start", "range_end"))
    # A sensor that two stations list is asked once, for the longer of their ranges.
    ranges = windows.groupBy("sensor_id").agg(F.min("range_start").alias("range_start"),
                                              F.max("range_end").alias("range_end"))
    iso = "date_format({}, \"yyyy-MM-dd'T'HH:mm:ss'Z'\")"
    pages = landed("measurement_records", _requests(
        ranges, "sensor_id", "format_string('/v3/sensors/%d/measurements', sensor_id)",
        datetime_from=iso.format("range_start"), datetime_to=iso.format("range_end")))
    _failed(raw_pages(landing, folder)).select("landed_table", "request_id", "path", "error").write.parquet(
        f"{folder}/failed_requests")
    return Fetched(folder, here, windows, _owing(windows, pages),
                   landing.spark.read.parquet(f"{folder}/failed_requests"))


def station_failures(got: Fetched, wh: Warehouse) -> DataFrame:
    """``station_id, failure`` of every stored station: the first thing that kept its readings away.

    That is 'listing' if no answer listed it, 'sensors' if its sensor list is missing,
    'no_sensors' if it has none to monitor, 'readings' if one of them did not answer, or null.
    Call it before the next fetch, which replaces the stored sensors.
    """
    def flag(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("station_id").cast("long"), F.lit(True).alias(name)).distinct()

    silent = got.failed.where(F.col("landed_table") == "measurement_records").select(
        F.col("request_id").cast("long").alias("sensor_id"))
    found = wh.read("dim_station").select("station_id")
    for rows in (flag(ST.counting(wh.read("requested_landings")), "listed"),
                 flag(got.failed.where(F.col("landed_table") == "location_details")
                      .withColumnRenamed("request_id", "station_id"), "unanswered"),
                 flag(got.windows, "monitored"),
                 flag(got.windows.join(silent, "sensor_id", "left_semi"), "silent")):
        found = found.join(rows, "station_id", "left")
    return found.select("station_id", F.when(F.col("listed").isNull(), "listing")
                        .when(F.col("unanswered"), "sensors").when(F.col("monitored").isNull(), "no_sensors")
                        .when(F.col("silent"), "readings").alias("failure"))


def fetch_and_load(landing: Landing, wh: Warehouse, transport: Callable, as_of,
                   parallelism: int = 8, **retries) -> tuple[Fetched, J.LoadRun]:
    """One run from the service to the facts; watermarks move once the facts are written.

    What arrived is loaded. A run with failed requests is marked as incomplete, and its
    watermarks stay where a sensor did not answer, so that the next run catches up.
    """
    got = fetch(landing, wh, transport, as_of, parallelism, **retries)
    return got, J.load_measurements(got.landing, wh, windows=got.windows, owing=got.owing,
                                    incomplete=not got.failed.isEmpty())
