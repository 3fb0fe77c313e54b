"""Late skipping and last-wins against a run-by-run simulation of incremental loads."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from airshed.plans import measurements as M

T0 = dt.datetime(2024, 1, 1)
SCHEMA = ("sensor_id bigint, fetched_at timestamp, page int, pos int, value string, "
          "utc string, station_id bigint, parameter_id bigint, parameter string, unit string, "
          "sensor_pos int")


def _frame(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("period", F.struct(F.struct(F.col("utc").alias("utc"),
                                                     F.lit(None).cast("string").alias("local"))
                                            .alias("datetimeFrom"),
                                            F.lit(None).cast("struct<utc:string>")
                                            .alias("datetimeTo"))).drop("utc")


def simulate(rows):
    """Apply each landing time as one run, in order, as an incremental loader would."""
    facts, marks = {}, {}
    for f in sorted({r[1] for r in rows}):
        run = [r for r in rows if r[1] == f]
        written = {}
        for r in sorted(run, key=lambda r: (r[10], r[2], r[3])):
            sensor, _, page, pos, value, utc, station, pid = r[:8]
            if value is None or utc is None:
                continue
            ts = dt.datetime.fromisoformat(utc.replace("Z", ""))
            wm = marks.get((station, pid))
            if wm is not None and ts < wm:
                continue
            written[(station, r[8], ts)] = Decimal(value).quantize(Decimal("0.0001"))
        for key, v in written.items():
            facts[key] = v
            marks[(key[0], 2 if key[1] == "pm25" else 5)] = max(
                marks.get((key[0], 2 if key[1] == "pm25" else 5), key[2]), key[2])
    return facts


def _random_rows(seed):
    rnd = random.Random(seed)
    rows = []
    for landing in range(12):
        fetched = T0 + dt.timedelta(hours=landing, minutes=rnd.randint(0, 50))
        for pos in range(rnd.randint(1, 6)):
            station = rnd.choice([1, 2])
            pid, name = rnd.choice([(2, "pm25"), (5, "no2")])
            sensor = station * 100 + pid * 10 + rnd.choice([0, 1])
            hour = max(0, landing + rnd.randint(-4, 2))
            ts = (T0 + dt.timedelta(hours=hour)).strftime("%Y-%m-%dT%H:%M:%SZ")
            value = rnd.choice([f"{rnd.randint(0, 50)}.{rnd.randint(0, 99):02d}", None])
            rows.append((sensor, fetched, 1, pos, value, ts, station, pid, name, "u",
                         sensor % 10))
        if rows and rnd.random() < 0.3:
            rows.append(rows[-1])  # a page landed twice
    return rows


def _load(df):
    """What one load writes and what it skips as late, by the steps that loads run."""
    marked = M.mark_late(M.measurement_flatten(df))
    return M.key_winners(marked.where(~F.col("late"))), M.with_lag(marked)


def test_set_based_load_equals_run_by_run(spark):
    for seed in range(6):
        rows = _random_rows(seed)
        got = {(r.station_id, r.parameter, r.measurement_timestamp): r.value
               for r in _load(_frame(spark, rows))[0].collect()}
        assert got == simulate(rows), seed


def test_late_reading_is_skipped_and_resend_at_watermark_replaces(spark):
    f1, f2, f3 = (T0 + dt.timedelta(hours=h) for h in (10, 11, 12))
    rows = [
        (120, f1, 1, 0, "5", "2024-01-01T05:00:00Z", 1, 2, "pm25", "u", 0),
        (120, f2, 1, 0, "7", "2024-01-01T05:00:00Z", 1, 2, "pm25", "u", 0),  # re-sent: replaces
        (120, f3, 1, 0, "9", "2024-01-01T04:00:00Z", 1, 2, "pm25", "u", 0),  # late: skipped
        (121, f2, 1, 0, "8", "2024-01-01T05:00:00Z", 1, 2, "pm25", "u", 1),  # later sensor wins
    ]
    facts, late = _load(_frame(spark, rows))
    got = {(r.measurement_timestamp.hour, r.value) for r in facts.collect()}
    assert got == {(5, Decimal("8.0000"))}
    assert [(r.sensor_id, r.lag) for r in late.collect()] == [(120, 3600)]


def test_rejects_and_accepts_partition_the_input(spark):
    rows = [(1, T0, 1, i, v, u, 1, 2, "pm25", "u", 0) for i, (v, u) in enumerate([
        ("1.5", "2024-01-01T00:00:00Z"), (None, "2024-01-01T00:00:00Z"),
        ("abc", "2024-01-01T00:00:00Z"), ("1000000", "2024-01-01T00:00:00Z"),
        ("2", "2025-13-02T00:00:00Z"), ("3", None)])]
    df = _frame(spark, rows)
    reasons = {r.pos: r.reason for r in M.measurement_rejects(df).collect()}
    assert reasons == {1: "missing_value", 2: "bad_value", 3: "out_of_range", 4: "bad_time",
                       5: "bad_time"}
    assert M.measurement_flatten(df).count() + len(reasons) == len(rows)


def test_first_facts_are_stored_without_a_merge(spark, scratch, monkeypatch):
    from pyspark.sql import functions as F
    from airshed import warehouse
    from airshed.schemas import FACT_STORED
    wh = warehouse.Warehouse(spark, scratch + "/warehouse")
    given = {"timestamp": "2025-01-02 00:00:00", "date": "2025-01-02"}

    def fact(**changed):
        return spark.range(1).select(*[
            F.lit(changed.get(f.name, given.get(f.dataType.simpleString(), "1"))).cast(f.dataType).alias(f.name)
            for f in FACT_STORED])

    with monkeypatch.context() as first:
        first.setattr(warehouse, "last_per_key", None)
        assert wh.merge_facts(fact())
    assert wh.merge_facts(fact(value="2", landed_at="2025-01-03 00:00:00"))
    assert [float(r.value) for r in wh.read_facts().collect()] == [2.0]
