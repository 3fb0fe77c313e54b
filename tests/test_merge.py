from airshed.operators import merge as MG
from airshed.operators.keys import assign_surrogate_keys
from airshed.operators.select import select_rows

SCHEMA = "station_id bigint, station_name string, provider_name string, locality string"


def _t(spark):
    return spark.createDataFrame([(1, "A", "P", "X"), (2, "B", None, "Y")], SCHEMA)


def _s(spark):
    return spark.createDataFrame([(2, "B2", None, "Z"), (3, "C", "Q", "Z")], SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_overwrites_listed_columns_even_with_null(spark):
    t = spark.createDataFrame([(1, "A", "P", "X"), (2, "B", "P", "Y")], SCHEMA)
    out = MG.upsert(t, _s(spark), ["station_id"], ["station_name", "provider_name"])
    assert _rows(out) == [(1, "A", "P", "X"), (2, "B2", None, "Y"), (3, "C", "Q", "Z")]
    again = MG.upsert(out, _s(spark), ["station_id"], ["station_name", "provider_name"])
    assert _rows(again) == _rows(out)


def test_update_matched_never_inserts(spark):
    out = MG.update_matched(_t(spark), _s(spark), ["station_id"], ["station_name", "missing"])
    assert _rows(out) == [(1, "A", "P", "X"), (2, "B2", None, "Y")]


def test_insert_if_absent_keeps_existing_and_first_new(spark):
    src = spark.createDataFrame(
        [(2, "B9", None, "Z", 1), (3, "C2", "Q", "Z", 2), (3, "C1", "Q", "Z", 1)],
        SCHEMA + ", ord int")
    out = MG.insert_if_absent(_t(spark), src, ["station_id"], [("ord", True)])
    assert _rows(out) == [(1, "A", "P", "X"), (2, "B", None, "Y"), (3, "C1", "Q", "Z")]


def test_insert_conflicts(spark):
    src = spark.createDataFrame([(2, "x", None, "Z"), (3, "C", None, "Z"), (3, "D", None, "Z"),
                                 (4, "E", None, "Z")], SCHEMA)
    got = _rows(MG.insert_conflicts(_t(spark), src, ["station_id"]))
    assert got == [(2, "exists"), (3, "repeated")]
    assert MG.insert_conflicts(_t(spark), _s(spark).where("station_id = 3"),
                               ["station_id"]).isEmpty()


def test_upsert_actions(spark):
    acts = MG.upsert_actions(_t(spark), _s(spark), ["station_id"], ["station_name"])
    got = sorted((r.station_id, r._action) for r in acts.collect())
    assert got == [(1, "keep"), (2, "update"), (3, "insert")]


def test_surrogate_keys_are_stable(spark):
    empty = spark.createDataFrame([], "station_id bigint, station_sk int")
    first = assign_surrogate_keys(empty, spark.range(5, 8).withColumnRenamed("id", "station_id"),
                                  ["station_id"], "station_sk")
    first_keys = {r.station_id: r.station_sk for r in first.collect()}
    assert sorted(first_keys.values()) == [1, 2, 3]
    second = assign_surrogate_keys(first, spark.range(3, 10).withColumnRenamed("id", "station_id"),
                                   ["station_id"], "station_sk")
    keys = {r.station_id: r.station_sk for r in second.collect()}
    assert all(keys[k] == v for k, v in first_keys.items())
    assert len(set(keys.values())) == 7 and min(k for k in keys.values() if k not in
                                                first_keys.values()) > 3


def test_select_rows_null_criterion(spark):
    out = select_rows(_t(spark), {"provider_name": None})
    assert _rows(out) == [(2, "B", None, "Y")]
    assert select_rows(_t(spark), {}).count() == 2
    assert select_rows(_t(spark), {"station_name": "a"}).count() == 0
