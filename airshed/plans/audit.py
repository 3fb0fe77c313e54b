"""Audit of a built warehouse against its declared keys, checks and references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.quality import orphans, repeated_keys


def _rows_with_repeats(df: DataFrame, key: list[str]) -> DataFrame:
    rep = repeated_keys(df, key)
    return rep.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").cast("long").alias("violations"))


def constraint_audit(wh) -> DataFrame:
    """One row per rule with the number of offending rows (0 when the warehouse holds)."""
    country = wh.read("config_country")
    params = wh.read("config_parameter_to_monitor")
    loc = wh.read("dim_locality")
    st = wh.read("dim_station")
    facts = wh.read_facts()
    wm = wh.read("ctrl_parameter_high_watermark")
    st_required = ["station_sk", "station_id", "station_name", "locality_sk"]
    not_null = F.lit(False)
    for c in st_required:
        not_null = not_null | F.col(c).isNull()
    rules = {
        "country_id_unique": _rows_with_repeats(country, ["country_id"]),
        "country_code_unique": _rows_with_repeats(country, ["country_code"]),
        "locality_name_unique": _rows_with_repeats(loc, ["locality_name"]),
        "station_id_unique": _rows_with_repeats(st, ["station_id"]),
        "fact_key_unique": _rows_with_repeats(
            facts, ["station_sk", "parameter", "measurement_timestamp"]),
        "watermark_key_unique": _rows_with_repeats(wm, ["station_sk", "parameter_sk"]),
        "station_not_null": _count(st.where(not_null)),
        "latitude_range": _count(st.where((F.col("latitude") < -90) | (F.col("latitude") > 90))),
        "longitude_range": _count(st.where((F.col("longitude") < -180)
                                           | (F.col("longitude") > 180))),
        "value_range": _count(facts.where(F.abs("value") > F.lit(999999.9999))),
        "station_locality_fk": _count(orphans(st, "locality_sk", loc, "locality_sk")),
        "fact_station_fk": _count(orphans(facts, "station_sk", st, "station_sk")),
        "watermark_station_fk": _count(orphans(wm, "station_sk", st, "station_sk")),
        "watermark_parameter_fk": _count(orphans(wm, "parameter_sk", params, "parameter_sk")),
    }
    out = None
    for rule, df in rules.items():
        part = df.select(F.lit(rule).alias("rule"), "violations")
        out = part if out is None else out.unionByName(part)
    return out
