"""Warehouse loads over the smallest landing: replays, recovery, two-step loads."""

import pytest
from pyspark.sql import functions as F

from airshed import tasks
from airshed.plans import jobs as J
from airshed.plans import summaries as SM
from airshed.schemas import FACT_PARTITIONS, LANDED
from airshed.sources.landed import Landing
from airshed.warehouse import FACTS, READING_QUARANTINE


def _facts(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def full(spark, small):
    return _facts(tasks.load_measurements(spark, small))


def test_full_load_has_facts_and_unique_keys(spark, small, full):
    assert full
    keys = [(r[0], r[1], r[2]) for r in full]
    assert len(keys) == len(set(keys))


def test_recovery_after_fact_write_equals_uninterrupted(spark, small, full):
    assert _facts(tasks.load_recovery_replay(spark, small)) == full


def test_two_loads_equal_one(spark, small, full):
    assert _facts(tasks.overlap_reload(spark, small)) == full


def test_second_refresh_changes_nothing(spark, small):
    changes = tasks.noop_replay(spark, small).collect()
    assert len(changes) == 5
    assert all(r.inserted == 0 and r.updated == 0 and r.deleted == 0 for r in changes)


def test_watermarks_are_latest_fact_time(spark, small):
    wm = {(r.station_id, r.parameter_id): r.last_updated_at
          for r in tasks.watermark_advance(spark, small).collect()}
    hw = {(r.station_id, r.parameter_id): r.max_timestamp
          for r in tasks.batch_high_water(spark, small).collect()}
    assert all(wm[k] == v for k, v in hw.items())
    assert all(v is None for k, v in wm.items() if k not in hw)


def test_unfinished_run_is_detected_and_finished(spark, small):
    land = Landing(spark, small)
    wh = tasks.fresh_warehouse(spark, "unfinished")
    J.refresh_dimensions(land, wh)
    J.load_measurements(land, wh, stop_after="facts")
    assert wh.unfinished_runs()
    seeded = wh.read(J.WATERMARKS).where(F.col("last_updated_at").isNotNull()).count()
    assert seeded == 0
    assert J.finish_unfinished(wh)
    assert not wh.unfinished_runs()
    assert wh.read(J.WATERMARKS).where(F.col("last_updated_at").isNotNull()).count() > 0


def test_refresh_status_per_request(spark, small):
    status = tasks.warehouse_refresh(spark, small).collect()
    scopes = Landing(spark, small).report_scopes.count()
    assert len(status) == scopes
    for r in status:
        assert r.status in ("loaded", "no_country", "no_stations")
        assert (r.status == "loaded") == (r.country_found and r.stations > 0)


def test_station_keys_keep_first_run_values(spark, small):
    land = Landing(spark, small)
    wh = tasks.fresh_warehouse(spark, "keys")
    J.refresh_dimensions(land.landed_before(tasks.CUT_STATIONS, ("location_records",)), wh)
    first = {r.station_id: r.station_sk for r in wh.read("dim_station").collect()}
    J.refresh_dimensions(land, wh)
    second = {r.station_id: r.station_sk for r in wh.read("dim_station").collect()}
    assert first and len(second) > len(first)
    assert {k: second[k] for k in first} == first
    assert len(set(second.values())) == len(second)


def _stored(wh):
    """Everything a load leaves behind, without the run log."""
    rejects = wh.read_partitioned("quarantine_readings", READING_QUARANTINE)
    return _facts(wh.read_facts()), _facts(rejects), _facts(wh.read(J.WATERMARKS))


@pytest.fixture(scope="module")
def whole(spark, small):
    wh = tasks.fresh_warehouse(spark, "whole")
    J.refresh_dimensions(Landing(spark, small), wh)
    J.load_measurements(Landing(spark, small), wh)
    return wh


def _fact_files(wh):
    return sorted(r[0] for r in wh.read_facts().selectExpr("input_file_name()").distinct().collect())


def test_replay_leaves_fact_files_alone(spark, small, whole):
    before = _fact_files(whole)
    J.load_measurements(Landing(spark, small), whole)
    assert before and _fact_files(whole) == before


def test_load_after_a_stop_equals_an_uninterrupted_one(spark, small, whole):
    want = _stored(whole)
    land = Landing(spark, small)
    wh = tasks.fresh_warehouse(spark, "stopped")
    # A dimension write that stopped leaves a folder without a commit.
    wh._fs.mkdirs(wh._Path(f"{wh.root}/dim_station/v000001"))
    J.refresh_dimensions(land, wh)
    J.load_measurements(land, wh, stop_after="staged")
    assert not wh.read_facts().count()
    J.finish_unfinished(wh)
    assert want[1] and _stored(wh) == want
    # A partition that a stopped replacement had already moved away comes back.
    merge = f"{wh.root}/_merges/{FACTS}/m000001"
    lost = wh._leaves(f"{wh.root}/{FACTS}", len(FACT_PARTITIONS))[0]
    wh._move(f"{wh.root}/{FACTS}/{lost}", f"{merge}/data/{lost}")
    wh._fs.delete(wh._Path(f"{merge}/_applied"), False)
    assert _stored(wh) != want
    J.finish_unfinished(wh)
    assert _stored(wh) == want


def test_initialised_warehouse_takes_a_load(spark, small, whole):
    wh = tasks.fresh_warehouse(spark, "initialised")
    wh.create_partitioned(FACTS)
    assert wh.read_facts().count() == 0
    J.refresh_dimensions(Landing(spark, small), wh)
    J.load_measurements(Landing(spark, small), wh)
    assert _stored(wh) == _stored(whole)


def test_new_landings_are_seen_in_one_session(spark, scratch):
    land = Landing(spark, scratch)
    before = land.state()
    spark.range(1).write.parquet(land.path("report_scopes"))
    assert land.state() != before


def _series(wh, parameter=None, stations=None):
    facts = J.facts_by_id(wh).select(*tasks.FACT_COLUMNS)
    facts = facts if parameter is None else facts.where(F.col("parameter") == parameter)
    return _facts(facts if stations is None else facts.where(F.col("station_id").isin(stations)))


def test_refresh_reads_new_files_and_the_history_of_new_series(spark, small, whole, scratch):
    land, cut = Landing(spark, small), "2024-09-01T00:00:00Z"
    for name in set(LANDED) - {"measurement_records"}:
        land.table(name).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    early, late = (part.measurement_records for part in (land.landed_before(cut), land.landed_from(cut)))
    readings = f"{scratch}/measurement_records.parquet"
    late.coalesce(1).write.parquet(readings)
    here = Landing(spark, scratch)
    # At first a single pollutant and some of the requests; the older landings come as a back-filled file.
    few = here.with_tables(monitor_config=here.monitor_config.where("parameter_name = 'pm25'"),
                           report_scopes=here.report_scopes.where("request_id % 2 = 0"))
    wh, plain = (tasks.fresh_warehouse(spark, n) for n in ("files", "plain"))
    for target, landing in ((wh, few), (plain, few.with_tables(measurement_records=late))):
        J.refresh_dimensions(landing, target)
        J.load_measurements(landing, target)
    known = [r[0] for r in wh.read("dim_station").select("station_id").collect()]
    early.coalesce(1).write.mode("append").parquet(readings)
    J.load_measurements(few.with_tables(measurement_records=early), plain)
    J.refresh_dimensions(here, wh)
    run = J.load_measurements(here, wh).run
    assert wh.read_part(run, "read_files").count() == 1
    everywhere = [r[0] for r in wh.read("dim_station").select("station_id").collect()]
    new = sorted(set(everywhere) - set(known))
    assert new and _series(wh, "pm25", known) == _series(plain)
    assert _series(wh, "pm25", new) == _series(whole, "pm25", new)
    assert _series(wh, "no2") == _series(whole, "no2") != []
    # Nothing new: no reading is read, and nothing changes.
    before = _stored(wh)
    again = J.load_measurements(here, wh)
    assert again.staged.isEmpty() and _stored(wh) == before


def test_monthly_loads_equal_one_load(spark, small, full):
    land = Landing(spark, small)
    wh = tasks.fresh_warehouse(spark, "quarters")
    J.refresh_dimensions(land, wh)
    cuts = ["2023-07-01T00:00:00Z", "2024-02-01T00:00:00Z", "2024-11-01T00:00:00Z", "2026-01-01T00:00:00Z"]
    added = 0
    for start, end in zip(cuts, cuts[1:]):
        run = J.load_measurements(land.landed_from(start).landed_before(end), wh, count_late=True)
        added += run.changes.agg(F.sum("inserted")).first()[0]
        assert run.skipped_late >= 0
    assert _facts(J.facts_by_id(wh).select(*tasks.FACT_COLUMNS)) == full and added == len(full)


def test_summaries_catch_up_after_a_stop(spark, small, whole):
    land = Landing(spark, small)
    wh = tasks.fresh_warehouse(spark, "summaries")
    J.refresh_dimensions(land, wh)
    # The load stops once its facts are written, and nobody summarises its days.
    J.load_measurements(land.landed_before(tasks.CUT_READINGS), wh, stop_after="facts")
    J.load_measurements(land, wh)
    assert len(SM.refresh_summaries(wh)) == 2 and not SM.refresh_summaries(wh)
    columns = [c for c in SM.SUMMARY.fieldNames() if c != "refresh"]
    assert _facts(SM.stored_summaries(wh).select(*columns)) == _facts(
        SM.summarise(whole.read_facts()).select(*columns))


def test_quarantine_summary_drops_copies_by_place_and_reason_only(spark, small):
    plan = tasks.quarantine_summary(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "first(period" not in plan
