"""The reading stream, split into several files, against the batch definitions."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from airshed import tasks
from airshed.plans import jobs as J
from airshed.plans import measurements as M
from airshed.plans.model import reading_step
from airshed.schemas import LANDED
from airshed.sources.landed import Landing
from airshed.streaming import loads, silence


@pytest.fixture(scope="module")
def split_landing(spark, small):
    """A copy of the smallest landing whose readings are spread over three files."""
    import tempfile
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = Landing(spark, small)
    for name in ["country_catalog", "monitor_config", "location_records", "location_details",
                 "report_scopes"]:
        land.table(name).write.parquet(os.path.join(root, f"{name}.parquet"))
    (land.measurement_records.withColumn("_part", F.abs(F.hash("fetched_at")) % 3)
     .repartition(3, "_part").drop("_part")
     .write.parquet(os.path.join(root, "measurement_records.parquet")))
    return root


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_load_counts_late_readings_and_survives_restart(spark, split_landing):
    land = Landing(spark, split_landing)
    wh = tasks.fresh_warehouse(spark, "stream_test")
    J.refresh_dimensions(land, wh)
    loads.stream_facts(land, wh, files_per_batch=1)
    first = _rows(J.facts_by_id(wh), tasks.FACT_COLUMNS)
    loads.stream_facts(land, wh, files_per_batch=1)  # restart: nothing new to load
    assert _rows(J.facts_by_id(wh), tasks.FACT_COLUMNS) == first
    rd = reading_step(land, wh.read("dim_station"), wh.read("config_parameter_to_monitor"),
                      skip_late=False)
    assert first == _rows(rd.batch, tasks.FACT_COLUMNS)


def test_stream_quarantine_equals_batch_rejects(spark, split_landing):
    land = Landing(spark, split_landing)
    got = loads.stream_quarantine(land, tasks.fresh_warehouse(spark, "rejects"), files_per_batch=1)
    cols = ["sensor_id", "fetched_at", "page", "pos", "value", "reason"]
    exp = M.measurement_rejects(land.distinct("measurement_records"))
    assert _rows(got, cols) == _rows(exp, cols)


def test_stream_sensor_high_water(spark, split_landing):
    land = Landing(spark, split_landing)
    got = loads.stream_sensor_high_water(land, tasks.fresh_warehouse(spark, "hw"), 1)
    checked = M.with_checks(land.distinct("measurement_records"))
    exp = checked.groupBy("sensor_id").agg(
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.max(F.when(F.col("reason").isNull(), F.col("measurement_timestamp"))).alias("latest"))
    cols = ["sensor_id", "valid", "rejected", "latest"]
    assert _rows(got, cols) == _rows(exp, cols)


def test_stream_exceedance_days_match_batch_report(spark, split_landing):
    from airshed.plans import reports as R
    land = Landing(spark, split_landing)
    wh = tasks.fresh_warehouse(spark, "stream_exceed")
    J.refresh_dimensions(land, wh)
    loads.stream_facts(land, wh, on_batch=loads.exceedance_updater(wh), files_per_batch=1)
    got = loads.exceedance_report(wh.read(loads.EXCEED_DAYS))
    exp = R.exceedance_days(wh.read_facts(), wh.read("dim_station"), wh.read("dim_locality"))
    cols = ["locality", "country", "parameter", "unit", "exceedance_days", "day_count"]
    assert _rows(got, cols) == _rows(exp, cols)


def test_silences_do_not_depend_on_batches_or_restarts(spark, scratch):
    rng, start = random.Random(4), dt.datetime(2024, 3, 1)
    # Landings made up for this test; sensor 3 never sends a good value, and 4 stops for good.
    hours = {1: rng.sample(range(400), 25), 2: list(range(0, 400, 24)), 3: [5, 300], 4: [1, 2, 2, 26, 51]}
    rows = [(s, start + dt.timedelta(hours=h), 1, 0, "x" if s == 3 else "1.5",
             {"datetimeFrom": {"utc": "2024-03-01T00:00:00Z"}}) for s, of in hours.items() for h in of]
    rng.shuffle(rows)
    land = Landing(spark, scratch)
    columns = ["sensor_id", "fetched_at", "page", "pos", "value", "period"]
    for part in (rows[::2], rows[1::2], rows[:9]):
        (spark.createDataFrame([dict(zip(columns, r)) for r in part], LANDED["measurement_records"]).coalesce(1)
         .write.mode("append").parquet(os.path.join(scratch, "measurement_records.parquet")))
    clock, want = max(h for of in hours.values() for h in of), []
    for s in (1, 2, 4):
        own = sorted(set(hours[s]))
        for a, b in zip(own, [*own[1:], None]):
            if (clock if b is None else b) - a > 24:
                want.append((s, *[h if h is None else start + dt.timedelta(hours=h) for h in (a, b)]))
    wh = tasks.fresh_warehouse(spark, "silence_test")
    for _ in range(2):
        got = silence.stream_silences(land, wh, files_per_batch=1)
        assert _rows(got, ["sensor_id", "silent_since", "resumed_at"]) == want
