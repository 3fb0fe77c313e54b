import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airshed.functions import normalize_name, parse_instant, with_number, with_round4


def _round(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = with_round4(with_number(df, "v", "n"), "n", "r").collect()
    return {r.v: r.r for r in rows}


def test_rounding_follows_binary_value(spark):
    got = _round(spark, ["12.34567", "12.34565", "1.00005", "2.00005", "0.03125", "0", "-1",
                         "12.5", " 7.25 ", "1e3", "-12.34565"])
    assert got["12.34567"] == Decimal("12.3457")
    assert got["12.34565"] == Decimal("12.3456")
    assert got["1.00005"] == Decimal("1.0001")
    assert got["2.00005"] == Decimal("2.0000")
    assert got["0.03125"] == Decimal("0.0312")
    assert got["0"] == Decimal("0.0000")
    assert got["-1"] == Decimal("-1.0000")
    assert got[" 7.25 "] == Decimal("7.2500")
    assert got["1e3"] == Decimal("1000.0000")
    assert got["-12.34565"] == Decimal("-12.3456")


def test_rounding_matches_python_round_on_random_values(spark):
    import random
    rnd = random.Random(7)
    texts = [f"{rnd.uniform(-5000, 5000):.5f}" for _ in range(3000)]
    texts += [f"{rnd.randint(0, 9999)}.{rnd.randint(0, 9999):04d}5" for _ in range(3000)]
    got = _round(spark, texts)
    for t in texts:
        exp = Decimal(repr(round(float(t), 4))).quantize(Decimal("0.0001"))
        assert got[t] == exp, t


def test_bad_and_out_of_range_values(spark):
    df = spark.createDataFrame([(t,) for t in [None, "abc", "true", "NaN", "", "inf", "1e400",
                                               "1000000", "999999.99996", "999999.9999"]],
                               "v string")
    rows = {r.v: (r.n, r.r) for r in with_round4(with_number(df, "v", "n"), "n", "r").collect()}
    for bad in [None, "abc", "true", "NaN", "", "inf", "1e400"]:
        assert rows[bad][0] is None, bad
    assert rows["1000000"][0] == 1e6 and rows["1000000"][1] is None
    assert rows["999999.99996"][1] is None  # rounds to 1000000.0000
    assert rows["999999.9999"][1] == Decimal("999999.9999")


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T21:00:00-03:00", dt.datetime(2024, 1, 2, 0, 0)),
    ("2024-01-30T01:00:00Z", dt.datetime(2024, 1, 30, 1, 0)),
    ("2025-13-02T00:00:00Z", None),
    ("2024-02-30T00:00:00Z", None),
    ("", None),
    (None, None),
    ("03/02/2025 10:00", None),
    ("2024-01-01T21:00:00.5Z", None),
])
def test_instants(spark, text, expected):
    row = spark.createDataFrame([(text,)], "u string").select(
        parse_instant(F.col("u")).alias("t")).first()
    assert row.t == expected


def test_normalize_strips_unicode_space_and_keeps_accents(spark):
    # Made-up locality texts with tabs, an ideographic space and a file separator.
    texts = ["\tSANTIAGO ", "　Port Vellamar　", "\x1cÑuñoa\x1f", "Santiago Centro", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", normalize_name("s").alias("n")).collect()
    got = {r.s: r.n for r in rows}
    assert got["\tSANTIAGO "] == "santiago"
    assert got["　Port Vellamar　"] == "port vellamar"
    assert got["\x1cÑuñoa\x1f"] == "ñuñoa"
    assert got["Santiago Centro"] == "santiago centro"
    assert got[""] == "" and got[None] is None
