"""Plan shape: pruned scans, pushed filters, no Python in the hot path."""

import re

from airshed import tasks
from airshed.plans.measurements import measurement_rejects
from airshed.sources.landed import Landing


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_prunes_and_pushes_filters(spark, small):
    plan = _plan(tasks.pm25_mean_7d(spark, small))
    assert re.search(r"PushedFilters: \[[^]]*measurement_timestamp", plan)
    assert re.search(r"PartitionFilters: \[[^]]*measurement_date", plan)
    assert "Python" not in plan


def test_reading_validation_stays_in_the_jvm(spark, small):
    plan = _plan(tasks.measurement_flatten(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reading_validation_reads_only_the_start_time(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = _plan(measurement_rejects(Landing(spark, small).measurement_records))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "period:struct<datetimeFrom:struct<utc:string>>" in plan
