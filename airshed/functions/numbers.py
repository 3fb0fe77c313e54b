"""Reading values: text to number, and rounding as the source system does.

The source system rounds a reading with binary-exact half-even rounding of
the double (``round(x, 4)`` on an IEEE double), so ``12.34565`` (stored as
12.345649999...) becomes 12.3456 while ``1.00005`` (stored as 1.000050000...1)
becomes 1.0001. Spark's ``round`` and decimal casts round the decimal text
instead, so the rounding is rebuilt here from exact floating-point steps,
entirely as JVM column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.text import strip_space
from airshed.schemas import VALUE_TYPE

# Sign, digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Largest magnitude decimal(10,4) holds, times 10^4.
MAX_SCALED = 9999999999.0
# Splitting constant 2^27 + 1 of Dekker's exact product.
_SPLIT = 134217729.0
_SCALE = 10000.0


def bind(value: Column, fn) -> Column:
    """``fn(v)`` with ``value`` computed once and referenced through a lambda variable.

    Optimizer rules that substitute column aliases (filter pushdown, project
    collapsing) would otherwise copy a costly input into every reference.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def number_of(text: Column) -> Column:
    """Stripped text read as a finite double, else null."""
    def read(t):
        def finite(n):
            return F.when(~F.isnan(n) & (F.abs(n) < F.lit(float("inf"))), n)
        return bind(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")), finite)
    return bind(strip_space(text), read)


def round4_of(x: Column) -> Column:
    """``x`` rounded to 4 places by its exact binary value, as decimal(10,4).

    ``p = x * 10^4`` is rounded to a double; ``err`` is the exact error of that
    product, found with Dekker's split of ``x`` into a 26-bit high part and the
    rest. Only when ``p`` lands exactly on a half does the error decide the
    direction; exact halves round to even, like the source system. Null when
    the rounded magnitude exceeds 999999.9999.
    """
    def rounded(v):
        p = v * F.lit(_SCALE)
        c = v * F.lit(_SPLIT)
        hi = c - (c - v)
        err = (hi * F.lit(_SCALE) - p) + (v - hi) * F.lit(_SCALE)
        half = (p - F.floor(p)) == F.lit(0.5)
        k = (F.when(half & (err > 0), F.ceil(p).cast("double"))
             .when(half & (err < 0), F.floor(p).cast("double"))
             .otherwise(F.rint(p)))
        ok = (F.abs(v) < F.lit(1.0e7)) & (F.abs(k) <= F.lit(MAX_SCALED))
        return F.when(ok, (k.cast("long").cast("decimal(18,0)") / F.lit(10000)).cast(VALUE_TYPE))
    return bind(x, rounded)


def with_number(df: DataFrame, text_col: str, out: str = "number") -> DataFrame:
    """Adds ``out``: the stripped text of ``text_col`` read as a finite double.

    Built from named intermediate columns, which whole-stage code generation
    compiles; ``_``-prefixed helpers are dropped.
    """
    t, n = f"_{out}_txt", f"_{out}_raw"
    return (df.withColumn(t, strip_space(F.col(text_col)))
            .withColumn(n, F.when(F.col(t).rlike(NUMBER_PATTERN), F.col(t).try_cast("double")))
            .withColumn(out, F.when(~F.isnan(n) & (F.abs(n) < F.lit(float("inf"))), F.col(n)))
            .drop(t, n))


def with_round4(df: DataFrame, x_col: str, out: str) -> DataFrame:
    """Adds ``out``: ``x_col`` rounded as in ``round4_of``, from named intermediate columns."""
    x = F.col(x_col)
    p, c, hi, err, k = (f"_{out}_{s}" for s in ("p", "c", "hi", "err", "k"))
    half = (F.col(p) - F.floor(p)) == F.lit(0.5)
    staged = (df.withColumn(p, x * F.lit(_SCALE)).withColumn(c, x * F.lit(_SPLIT))
              .withColumn(hi, F.col(c) - (F.col(c) - x))
              .withColumn(err, (F.col(hi) * F.lit(_SCALE) - F.col(p))
                          + (x - F.col(hi)) * F.lit(_SCALE))
              .withColumn(k, F.when(half & (F.col(err) > 0), F.ceil(p).cast("double"))
                          .when(half & (F.col(err) < 0), F.floor(p).cast("double"))
                          .otherwise(F.rint(p))))
    ok = (F.abs(x) < F.lit(1.0e7)) & (F.abs(F.col(k)) <= F.lit(MAX_SCALED))
    value = (F.col(k).cast("long").cast("decimal(18,0)") / F.lit(10000)).cast(VALUE_TYPE)
    return staged.withColumn(out, F.when(ok, value)).drop(p, c, hi, err, k)
