"""Localities: match station listings to requests and keep the locality dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.text import match_key, strip_space
from airshed.operators.keys import assign_surrogate_keys
from airshed.operators.latest import first_per_key
from airshed.operators.merge import upsert

SCOPE_KEY = ["country_id", "locality_key"]


def scope_keys(match: DataFrame) -> DataFrame:
    """Requests whose country loads, with their locality match key and stripped text.

    Requests with a null or empty locality can never match and are dropped.
    """
    return (match.where(F.col("error").isNull())
            .withColumn("locality_key", match_key("locality"))
            .withColumn("locality_text", strip_space("locality"))
            .where(F.col("locality_key").isNotNull())
            .select("request_id", "requested_at", "country_id", "country_code", "country_name",
                    "locality_key", "locality_text"))


def keyed_records(records: DataFrame) -> DataFrame:
    """Station records that can match, with the match key of their locality."""
    return (records.withColumn("locality_key", match_key("locality"))
            .where(F.col("locality_key").isNotNull()))


def matched_records(scopes: DataFrame, records: DataFrame) -> DataFrame:
    """Records whose (country, locality key) some request asks for.

    Requests are reduced to their distinct keys first, so a locality asked for
    by thousands of requests still costs one match per record.
    """
    keys = scopes.select(*SCOPE_KEY).distinct()
    return keyed_records(records).join(keys, SCOPE_KEY, "left_semi")


def locality_filter(scopes: DataFrame, records: DataFrame) -> DataFrame:
    """One row per matching (request, record) pair."""
    m = matched_records(scopes, records).select(
        *SCOPE_KEY, "station_id", "fetched_at", "page", "pos")
    return (m.join(scopes.select("request_id", *SCOPE_KEY), SCOPE_KEY)
            .select("request_id", "station_id", "country_id", "fetched_at", "page", "pos"))


def loading_scopes(scopes: DataFrame, matched: DataFrame) -> DataFrame:
    """Requests whose locality matches at least one landed record of their country."""
    return scopes.join(matched.select(*SCOPE_KEY).distinct(), SCOPE_KEY, "left_semi")


def locality_rows(scopes: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per stripped locality text; the latest request decides its country."""
    return first_per_key(loading_scopes(scopes, matched), ["locality_text"],
                         [("requested_at", False), ("request_id", False)],
                         keep=["country_code", "country_name"]
                         ).withColumnRenamed("locality_text", "locality_name")


def load_localities(scopes: DataFrame, matched: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert on the locality name, updating country code and name; keys stay.

    ``matched`` holds the station records that some request asks for.
    """
    src = locality_rows(scopes, matched)
    merged = upsert(existing.drop("locality_sk"), src, ["locality_name"],
                    ["country_code", "country_name"])
    keyed = assign_surrogate_keys(existing, merged, ["locality_name"], "locality_sk")
    return keyed.select(*existing.columns)
