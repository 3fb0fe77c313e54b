"""Nearest stations and percentiles against brute force, and the dimensions of a small landing."""

import datetime as dt
import math
import random

from airshed import tasks
from airshed.plans import jobs as J
from airshed.plans import places, summaries
from airshed.schemas import COUNTRY_RECORD, LANDED, WAREHOUSE
from airshed.sources.json_scan import scan_results
from airshed.sources.landed import Landing

NOON = dt.datetime(2024, 5, 1, 12)


def _km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return round(2 * places.EARTH_KM * math.asin(min(1, math.sqrt(h))), 3)


def test_nearest_stations_match_all_pairs(spark):
    rng = random.Random(2)
    own = [(90, 0), (90, 77), (-89.9, 10), (12, 180), (12, -180), (12.001, -179.999), (0, 0), (40, None)]
    own += [(50, 8)] * 9 + [(50 + rng.gauss(0, 0.01), 8 + rng.gauss(0, 0.01)) for _ in range(30)]
    own += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)]
    df = spark.createDataFrame([(i, float(a), None if b is None else float(b)) for i, (a, b) in enumerate(own)],
                               "station_id long, latitude double, longitude double")
    want = {}
    for i, a in enumerate(own):
        near = sorted((_km(a, b), j) for j, b in enumerate(own) if j != i and None not in (*a, *b))
        want |= {(i, n + 1): (j, km) for n, (km, j) in enumerate(near[:5])}
    got = places.nearest(df, 5, tasks.fresh_warehouse(spark, "near").write).collect()
    assert {(r.station_id, r.position): (r.neighbour_id, r.km) for r in got} == want


def test_percentiles_come_from_daily_sketches(spark):
    rng = random.Random(3)
    facts = [(s, "pm25", dt.date(2024, 1 + d // 28, 1 + d % 28), round(rng.lognormvariate(s, 1), 4))
             for s in (1, 2) for d in range(56) for _ in range(24 if s == 1 else 300)]
    df = spark.createDataFrame(facts, "station_sk int, parameter string, measurement_date date, v double").selectExpr(
        "station_sk", "parameter", "measurement_date", "cast(v as decimal(10,4)) as value")
    wh = tasks.fresh_warehouse(spark, "sketches")
    wh.read_facts = lambda: df
    stations = spark.createDataFrame([(1, "Town", "X"), (2, "Town", "X")], "station_sk int, locality_name string, country_name string")
    sketches = summaries.store_sketches(wh)
    assert sketches.count() == 112
    some = [("2024-01-05", "2024-02-03"), ("2024-02-03", "2024-02-03"), ("2023-01-01", "2023-12-31")]
    for ranges, n in ((summaries.calendar_ranges(), 3), (summaries.listed_ranges(some), 2)):
        rows = summaries.percentiles(sketches, stations, ranges).collect()
        assert len(rows) == n
        for r in rows:
            values = [v for _, _, day, v in facts if r.first_day <= day <= r.last_day]
            assert r.readings == len(values)
            for q, found in ((0.5, r.p50), (0.95, r.p95)):
                assert sum(v < found for v in values) <= (q + 0.01) * len(values)
                assert sum(v <= found for v in values) >= (q - 0.01) * len(values)


def test_dimensions_of_a_small_landing(spark):
    # Countries, stations and requests made up for this test.
    def table(name, *rows):
        return spark.createDataFrame(rows, LANDED[name])

    later = NOON + dt.timedelta(days=1)
    land = Landing(
        spark, "unused",
        country_catalog=table("country_catalog", (7, "XA", "Examplia", NOON, 1, 0), (8, "XB", "Elsewhere", NOON, 1, 1)),
        monitor_config=table("monitor_config", (2, "pm25", "µg/m³"), (5, "no2", "µg/m³")),
        location_details=table("location_details", (70, NOON, [{"id": 701, "parameter": {"id": 2, "name": "pm25", "units": "ppm"}}])),
        location_records=table(
            "location_records",
            *[dict(zip(("station_id", "country_id", "fetched_at", "page", "pos", "name", "locality", "provider", "coordinates"), r)) for r in (
                (70, 7, NOON, 1, 0, "Harbour", "Sample Town", {"name": "Net"}, {"latitude": 1.0, "longitude": 2.0}),
                (70, 7, later, 1, 0, "Harbour II", "Sample Town ", None, {"latitude": 1.5, "longitude": None}),
                (71, 7, NOON, 1, 1, None, "Sample Town", None, None), (72, 8, NOON, 1, 0, "Hill", "Sample Town", None, None))]),
        report_scopes=table("report_scopes", (1, NOON, " EXAMPLIA", "sample town "), (2, later, "examplia", "Sample Town"),
                            (3, NOON, "Nowhere", "x"), (4, NOON, "Elsewhere", "Other")))
    wh = tasks.fresh_warehouse(spark, "small")
    J.refresh_dimensions(land, wh)

    def stored(name, *leave):
        return sorted(tuple(r) for r in wh.read(name).drop(*leave).collect())

    assert stored("config_country", "country_sk") == [(7, "XA", "Examplia"), (8, "XB", "Elsewhere")]
    assert stored("dim_locality", "locality_sk") == [("Sample Town", "XA", "Examplia"), ("sample town", "XA", "Examplia")]
    assert stored("dim_station", "station_sk", "locality_sk") == [(70, "Harbour II", None, 1.5, None)]
    home = wh.read("dim_station").join(wh.read("dim_locality"), "locality_sk").first()
    assert home.locality_name == "sample town"
    assert [(r.station_id, r.reasons) for r in wh.read("quarantine_stations").collect()] == [(71, ["null_name"])]
    assert [r.last_updated_at for r in wh.read(J.WATERMARKS).collect()] == [None, None]
    # Both spellings are one place, named by the latest request; a repeat changes nothing.
    moved = [tuple(r) for r in places.rekey_localities(wh).collect()]
    assert moved == [(70, "sample town", "Examplia", "Sample Town", "XA", "Examplia")]
    tables = [stored(t) for t in WAREHOUSE if t != "fact_air_quality_measurement"]
    assert [tuple(r)[3:] for r in places.rekey_localities(wh).collect()] == [("Sample Town", "XA", "Examplia")]
    assert [stored(t) for t in WAREHOUSE if t != "fact_air_quality_measurement"] == tables


def test_declared_columns(spark, small):
    keys, texts = ("int", False), ("string", False)
    ident, place, time = ("bigint", False), ("double", True), ("timestamp", False)
    want = {
        "config_country": {"country_sk": keys, "country_id": ident, "country_code": texts, "country_name": texts},
        "config_parameter_to_monitor": {"parameter_sk": keys, "parameter_id": ident, "parameter_name": texts, "unit": texts},
        "dim_locality": {"locality_sk": keys, "locality_name": texts, "country_code": texts, "country_name": texts},
        "dim_station": {"station_sk": keys, "station_id": ident, "station_name": texts, "provider_name": ("string", True),
                        "latitude": place, "longitude": place, "locality_sk": keys},
        "fact_air_quality_measurement": {"station_sk": keys, "measurement_timestamp": time, "parameter": texts,
                                         "value": ("decimal(10,4)", False), "unit": texts},
        "ctrl_parameter_high_watermark": {"station_sk": keys, "parameter_sk": keys, "last_updated_at": ("timestamp", True)},
    }
    got = {}
    for r in tasks.warehouse_init(spark, small).collect():
        got.setdefault(r.table_name, {})[r.column_name] = (r.data_type, r.nullable)
    assert got == want


def test_records_keep_their_order_and_may_be_missing(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"results": [{"id": 3, "code": "C"}, {"id": 1}]}\n{"meta": 1}\n{"results": null}\n')
    rows = scan_results(spark, str(tmp_path), COUNTRY_RECORD).select("pos", "id", "code").collect()
    assert sorted(map(tuple, rows)) == [(0, 3, "C"), (1, 1, None)]
