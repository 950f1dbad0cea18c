from decimal import Decimal

from pyspark.sql import functions as F

from coinledger.functions import decimals as D
from coinledger.functions import valuation as V


def _one(spark, expr, **cols):
    df = spark.createDataFrame([tuple(Decimal(str(v)) for v in cols.values())],
                               ", ".join(f"{k} decimal(24,8)" for k in cols))
    return df.select(expr.alias("r")).first()["r"]


def test_market_cap(spark):
    assert _one(spark, V.market_cap(F.col("s"), F.col("p")), s=10, p=50000) == Decimal(500000)


def test_mvrv_and_nupl(spark):
    assert _one(spark, V.mvrv(F.col("m"), F.col("r")), m=200, r=100) == Decimal("2")
    assert _one(spark, V.nupl(F.col("m"), F.col("r")), m=200, r=100) == Decimal("0.5")


def test_zero_divisors_give_null(spark):
    assert _one(spark, V.sopr(F.col("a"), F.col("b")), a=10, b=0) is None
    assert _one(spark, V.mvrv(F.col("m"), F.col("r")), m=10, r=0) is None
    assert _one(spark, V.nupl(F.col("m"), F.col("r")), m=0, r=10) is None
    assert _one(spark, V.sopr(F.col("a"), F.col("b")), a=12, b=10) == Decimal("1.2")


def test_ratio_rounds_half_up_once(spark):
    # 1/3 and 2/3, a tie at the 13th place, and a negative tie
    assert _one(spark, D.ratio(F.col("a"), F.col("b")), a=1, b=3) == Decimal("0.333333333333")
    assert _one(spark, D.ratio(F.col("a"), F.col("b")), a=2, b=3) == Decimal("0.666666666667")
    # 0.00000001 / 20000 = 5E-13 exactly: a tie, rounded away from zero
    assert _one(spark, D.ratio(F.col("a"), F.col("b")), a="0.00000001", b=20000) == Decimal("0.000000000001")
    assert _one(spark, D.ratio(F.col("a"), F.col("b")), a="-0.00000001", b=20000) == Decimal("-0.000000000001")


def test_nupl_of_stubbed_day(spark):
    # Market cap 550000 against realized cap 500000.
    assert _one(spark, V.nupl(F.col("m"), F.col("r")), m=550000, r=500000) == Decimal("0.090909090909")


def test_tiny_products_keep_every_digit(spark):
    # decimal(24,8) * decimal(24,8) in plain Spark keeps 6 places and would give 0 here
    r = _one(spark, D.usd(F.col("a"), F.col("b")), a="0.00000001", b="12.34567891")
    assert r == Decimal("0.0000001234567891")
