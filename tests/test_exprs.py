import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import exprs as X


def one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_blank_to_null(spark):
    assert one(spark, ["", "  x ", "\t y\n", None, "   "], X.blank_to_null) == [None, "x", "y", None, None]


def test_numbers(spark):
    vals = ["abc", "12.9", "-12.9", "4,5", "n/a", "1e2", " 3", "+7", "12."]
    assert one(spark, vals, X.parse_int_truncated) == [None, 12, -12, None, None, 100, None, 7, 12]
    assert one(spark, ["4.445", "4.8", "-1", "123.45", "abc"], lambda c: X.parse_decimal(c, 4, 2)) == [
        Decimal("4.45"), Decimal("4.80"), Decimal("-1.00"), None, None]
    assert one(spark, ["17", "17.0", "17.5", "x", "-3"], X.parse_whole_long) == [17, 17, None, None, -3]


def test_booleans(spark):
    assert one(spark, ["True", "TRUE", "true", "yes", "0", None], X.parse_bool_true) == [True, True, True, False, False, None]


def test_day_month_year_dates(spark):
    vals = ["3/2/2017", "03/02/2017", "3/2", "", "99/2/2017", "31/2/2022", "2022-01-03", "45/3/2022"]
    assert one(spark, vals, X.parse_day_month_year) == [dt.date(2017, 2, 3), dt.date(2017, 2, 3), None, None, None,
                                                        None, None, None]
    assert one(spark, ["2024-02-29", "2023-02-29", "1/2/2024", "2024-1-2"], X.parse_iso_date) == [
        dt.date(2024, 2, 29), None, None, None]


def test_postal_codes(spark):
    assert one(spark, ["02134", "90049.0", "SW1A 1AA", "71720.0", None], X.postal_code) == [
        "2134", "90049", "SW1A 1AA", "71720", None]


def test_hash_and_keys(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    h = [r[0] for r in df.select(X.md5_joined("x", "y", "z")).collect()]
    assert h[0] == h[1]
    k = [r[0] for r in df.select(X.stable_key("x")).collect()]
    assert k[0] == k[1] and 0 <= k[0] < 2 ** 60


def test_date_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 9),), (dt.date(2024, 3, 11),)], "d date")
    rows = df.select(X.date_key("d"), X.is_weekend("d"), X.month_abbrev("d")).collect()
    assert [tuple(r) for r in rows] == [(20240309, True, "Mar"), (20240311, False, "Mar")]


def test_email_shape(spark):
    vals = ["a@b.co", " a@b.co", "a@b.co ", "é@ü.fr", "a at b.co", "a@b", "a@@b.co", "a@b.c@d.e"]
    got = one(spark, vals, lambda c: c.rlike(X.EMAIL_PATTERN))
    assert got == [True, False, False, True, False, False, False, False]
