"""Hand-made readings covering bounds, ties and rounding of the three reports."""

import datetime as dt
from decimal import Decimal

from airshed.plans import reports as R

AS_OF = "2024-01-31T00:00:00Z"
UNIT = "µg/m³"

STATIONS = [(1, 101, "Centro", 1), (2, 102, "Norte", 1), (3, 103, "Norte", 1), (4, 104, "Sur", 1),
            (5, 105, "Riverside", 2)]
LOCALITIES = [(1, "Santiago", "CL", "Chile"), (2, "London", "GB", "United Kingdom")]
FACTS = [
    (1, "pm25", "2024-01-10 12:00:00", "40.0000"),
    (1, "pm25", "2024-01-23 23:59:59", "25.0000"),
    (1, "pm25", "2024-01-24 00:00:00", "10.0000"),
    (2, "pm25", "2024-01-29 08:00:00", "-4.9801"),
    (1, "pm25", "2024-01-30 01:00:00", "30.0000"),
    (2, "pm25", "2024-01-30 23:30:00", "25.0001"),
    (5, "pm25", "2024-01-30 01:00:00", "99.0000"),
    (4, "no2", "2024-01-27 23:59:59", "500.0000"),
    (1, "no2", "2024-01-28 00:00:00", "30.0040"),
    (2, "no2", "2024-01-29 00:00:00", "50.0080"),
    (3, "no2", "2024-01-29 00:00:00", "10.0000"),
    (4, "no2", "2024-01-30 00:00:00", "30.0010"),
]


def _tables(spark):
    facts = spark.createDataFrame(
        [(sk, p, dt.datetime.fromisoformat(ts), Decimal(v), UNIT) for sk, p, ts, v in FACTS],
        "station_sk int, parameter string, measurement_timestamp timestamp, "
        "value decimal(10,4), unit string")
    stations = spark.createDataFrame(
        STATIONS, "station_sk int, station_id bigint, station_name string, locality_sk int")
    localities = spark.createDataFrame(
        LOCALITIES, "locality_sk int, locality_name string, country_code string, "
                    "country_name string")
    return facts, stations, localities


def test_mean_7d(spark):
    got = {(r.locality, r.country): r.mean_value
           for r in R.pm25_mean_7d(*_tables(spark), as_of=AS_OF).collect()}
    assert got == {("Santiago", "Chile"): 15.01, ("London", "United Kingdom"): 99.0}


def test_exceedance_days(spark):
    got = {(r.locality, r.exceedance_days, r.day_count)
           for r in R.exceedance_days(*_tables(spark)).collect()}
    assert got == {("Santiago", "2024-01-10, 2024-01-30", 2), ("London", "2024-01-30", 1)}


def test_no2_top_station_keeps_ties(spark):
    got = sorted((r.locality, r.station, r.mean_value)
                 for r in R.no2_top_station_3d(*_tables(spark), as_of=AS_OF).collect())
    assert got == [("Santiago", "Centro", 30.0), ("Santiago", "Norte", 30.0)]


def test_station_rank_competition_rank(spark):
    got = sorted((r.station, r.rnk) for r in R.station_rank(*_tables(spark), "no2").collect())
    assert got == [("Centro", 2), ("Norte", 2), ("Sur", 1)]


def test_insights_lines(spark):
    f, s, loc = _tables(spark)
    scopes = spark.createDataFrame(
        [(1, " chile ", "\tSANTIAGO "), (2, "United Kingdom", "london"), (3, "Chile", None),
         (4, "Chile", "Santiago Centro")], "request_id bigint, country string, locality string")
    lines = R.insights_report(scopes, R.pm25_mean_7d(f, s, loc, AS_OF), R.exceedance_days(f, s, loc),
                              R.no2_top_station_3d(f, s, loc, AS_OF))
    got = {(r.request_id, r.report): (r.found, r.line) for r in lines.collect()}
    assert len(got) == 12
    assert got[(1, 1)][0] and "15.01" in got[(1, 1)][1]
    assert got[(1, 2)][0] and "2024-01-10, 2024-01-30" in got[(1, 2)][1]
    assert got[(1, 3)][0] and "Centro" in got[(1, 3)][1]
    assert got[(2, 1)][0] and not got[(2, 3)][0]
    assert not any(got[(3, k)][0] for k in (1, 2, 3))
    assert not any(got[(4, k)][0] for k in (1, 2, 3))


def test_exact_mean_rounds_once(spark):
    # The mean is 0.00499999670: rounded to six places first, it would become 0.01.
    df = spark.range(30_303).selectExpr(
        "1L as station_id", "'pm25' as parameter",
        "cast(if(id = 0, 0.0049, 0.0050) as decimal(10,4)) as value")
    row = R.grouped_mean(df).first()
    assert row.mean_2dp == 0.0 and 0.00499 < row.mean_exact < 0.005
