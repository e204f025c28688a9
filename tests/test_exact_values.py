"""Values that are easily lost: digits, NULL places, headers, run dates, clock changes and repeated runs."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import sources, table
from salesmart.functions import exprs
from salesmart.mining import rfm
from salesmart.plans import changes, erp, validation
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import feeds


def test_numbers_are_rounded_and_cut_once(spark):
    df = spark.createDataFrame([("0.12344999999999999",), ("12.9999999999999",), ("-3.9",), ("1.25e1",), ("02134.5",), ("x",)], "t string")
    rows = df.select(exprs.parse_decimal("t", 14, 4), exprs.parse_int_truncated("t"), exprs.postal_code("t")).collect()
    assert [str(r[0]) for r in rows] == ["0.1234", "13.0000", "-3.9000", "12.5000", "2134.5000", "None"]
    assert [r[1] for r in rows] == [0, 12, -3, 12, 2134, None]
    assert [r[2] for r in rows] == ["0", "12", "-3", "12", "2134", "x"]


def test_email_with_line_break_is_refused(spark):
    df = spark.createDataFrame([("a@b.io",), ("a@b.io\n",)], "t string")
    assert [r[0] for r in df.select(F.col("t").rlike(exprs.EMAIL_PATTERN)).collect()] == [True, False]


def test_checksum_notices_a_value_that_moves_to_another_column(spark):
    one, two = (spark.createDataFrame([r], "city string, state string").agg(*changes.checksum_parts(spark.createDataFrame([r], "city string, state string"))).first() for r in (("Rome", None), (None, "Rome")))
    assert one != two


def test_feed_columns_by_name_and_later_file_wins(spark, tmp_path):
    (tmp_path / "1.csv").write_text("id,name\nA,old\n")
    (tmp_path / "2.csv").write_text("name,id\n" + "filler,B\n" * 50 + "new,A\n")
    feed = feeds.read_csv_feed(spark, str(tmp_path), ["id", "name", "missing"])
    last = feeds.last_line_per_key(feed, "id").where("id = 'A'").first()
    assert (last["name"], last["missing"]) == ("new", None)


def test_clock_change_does_not_shorten_a_cycle(spark):
    at = lambda h: dt.datetime(2024, 3, 31, h)
    rows = [{"id": i, "order_id": "O", "status": s, "status_date": at(h)} for i, (s, h) in enumerate((("Draft", 0), ("Shipped", 6)))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        assert erp.order_cycle_times(spark, sources(spark, status_history=rows)).first()["hours_to_ship"] == 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_period_that_ends_before_it_starts_is_passed_over(spark):
    period = {"period_code": "202401", "start_date": dt.date(2024, 3, 1), "end_date": dt.date(2024, 1, 1), "status": "closed"}
    assert validation.closed_period_orders(spark, sources(spark, fiscal_periods=[period])).count() == 0


def test_warehouse_run_date_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    early, late = (rfm.rfm_base(spark, Warehouse(spark, folder, day)).agg(F.min("recency_days")).first()[0] for day in ("2025-01-01", "2025-01-31"))
    assert late - early == 30
