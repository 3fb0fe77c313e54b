"""Jobs over several loads, and rejected requests, against reference SQL or stated results."""

import os

import duckdb
import pytest

from airshed import tasks
from airshed.plans.history import request_rejects
from airshed.schemas import WAREHOUSE


def test_every_reason_to_reject_a_request(spark):
    # Requests and countries made up for this test.
    match = spark.createDataFrame([
        (1, 1, None, None, None, "not_found", "Town"),
        (2, 2, 7, None, "Nocode", "invalid_record", " 　"),
        (3, 3, 8, "C" * 21, "Longcode", None, "Town"),
        (4, 4, 9, "LN", "N" * 151, None, "Town"),
        (5, 6, 10, "AA", "Later", None, None),
        (6, 5, 11, "AA", "Earlier", None, "T" * 301),
        (7, 7, 11, "AA", "Earlier", None, " " + "T" * 300),
        (8, 8, 12, "aa", "Other case", None, "Town"),
    ], "request_id long, requested_at int, country_id long, country_code string, "
       "country_name string, error string, locality string")
    assert {r.request_id: r.reasons for r in request_rejects(match).collect()} == {
        1: ["country_not_found"], 2: ["country_invalid", "locality_missing"],
        3: ["country_code_too_long"], 4: ["country_name_too_long"],
        5: ["country_code_taken", "locality_missing"], 6: ["locality_too_long"]}


def test_declared_tables_are_those_of_the_warehouse(spark, small):
    rows = tasks.warehouse_init(spark, small).collect()
    assert {(r.table_name, r.column_name) for r in rows} == {
        (t, c) for t, s in WAREHOUSE.items() for c in s.fieldNames()}
