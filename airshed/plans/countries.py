"""Countries: resolve requested country texts against the landed catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.text import normalize_name
from airshed.operators.keys import assign_surrogate_keys
from airshed.operators.latest import first_per_key

LATEST_IN_CATALOGUE = [("fetched_at", False), ("page", True), ("pos", True)]


def catalogue_choice(catalog: DataFrame) -> DataFrame:
    """One catalogue record per lower-cased name: latest landing, then lowest page and pos.

    Names are lower-cased but not stripped, so a padded name matches nothing.
    """
    named = catalog.where(F.col("name").isNotNull()).withColumn("name_key", F.lower("name"))
    return first_per_key(named, ["name_key"], LATEST_IN_CATALOGUE,
                         keep=["id", "code", "name", "fetched_at", "page", "pos"])


def valid_country(id_col="country_id", code="country_code", name="country_name"):
    return (F.col(id_col).isNotNull() & (F.col(id_col) != 0)
            & F.col(code).isNotNull() & (F.col(code) != "")
            & F.col(name).isNotNull() & (F.col(name) != ""))


def country_match(scopes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per request: the chosen catalogue country and an error, null when it loads.

    'not_found' when no record's lower-cased name equals the request's
    stripped, lower-cased text; 'invalid_record' when the chosen record lacks
    an id, a code or a name. The chosen record's landing position is kept in
    ``_fetched_at``, ``_page`` and ``_pos``.
    """
    choice = catalogue_choice(catalog).select(
        "name_key", F.col("id").alias("country_id"), F.col("code").alias("country_code"),
        F.col("name").alias("country_name"), F.col("fetched_at").alias("_fetched_at"),
        F.col("page").alias("_page"), F.col("pos").alias("_pos"), F.lit(True).alias("_found"))
    req = scopes.select("request_id", "requested_at", "country", "locality",
                        normalize_name("country").alias("name_key"))
    j = req.join(choice, "name_key", "left")
    error = (F.when(F.col("_found").isNull(), "not_found")
             .when(~valid_country(), "invalid_record"))
    return j.withColumn("error", error).drop("name_key", "_found")


def load_countries(match: DataFrame, existing: DataFrame) -> DataFrame:
    """Get-or-create: stored countries stay as they are; newly matched ones are added.

    When several requests pick different records of one id, the record of the
    latest landing decides.
    """
    ok = match.where(F.col("error").isNull())
    new = first_per_key(ok, ["country_id"],
                        [("_fetched_at", False), ("_page", True), ("_pos", True)],
                        keep=["country_code", "country_name"])
    new = new.join(existing.select("country_id"), "country_id", "left_anti")
    keyed = assign_surrogate_keys(existing, new, ["country_id"], "country_sk")
    return existing.unionByName(keyed.select(*existing.columns))
