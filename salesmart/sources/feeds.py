"""CSV feeds: all-text files typed by explicit converters, last line per key winning.

Feeds are read with an explicit all-string schema (nothing inferred). Every value is trimmed and an
empty value becomes NULL before typing; numbers are read only when the whole text is a number.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import (blank_to_null, parse_bool_true, parse_day_month_year, parse_decimal,
                               parse_int_truncated, parse_iso_date, parse_whole_long, postal_code)
from ..operators.dedup import latest_per_key


def read_csv_feed(spark: SparkSession, path: str, columns: Sequence[str], line_no: str = "line_no") -> DataFrame:
    """Read a headed CSV feed as text columns, numbering lines by their position in the file set.

    Columns are found by their names in each file's header; one that a file lacks is NULL. ``line_no``
    increases with the position in the feed (file name, then offset within the file), so the last line of a
    key can win without a single-task ordering.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    feed = None
    for i, file in enumerate(sorted(reader.csv(path).inputFiles())):
        lines = reader.csv(unquote(file))
        named = [(F.col(f"`{c}`") if c in lines.columns else F.lit(None)).cast("string").alias(c) for c in columns]
        lines = lines.select(*named, (F.monotonically_increasing_id() + F.lit(i << 44)).alias(line_no))
        feed = lines if feed is None else feed.union(lines)
    return feed if feed is not None else spark.createDataFrame([], ", ".join([*(f"`{c}` string" for c in columns), f"{line_no} long"]))


def trimmed(df: DataFrame, keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """Every text column trimmed, empty values as NULL."""
    return df.select(*[F.col(c) if c in keep else blank_to_null(c).alias(c) for c in df.columns])


def last_line_per_key(df: DataFrame, key: str) -> DataFrame:
    return latest_per_key(df, [key], [("line_no", "last")])


SUPPLIER_FEED_COLUMNS = ["supplier_id", "supplier_name", "country", "contact_email", "contact_phone", "rating",
                         "lead_time_days", "payment_terms", "active"]


def parse_suppliers(feed: DataFrame) -> DataFrame:
    """Typed supplier rows: one per supplier id, the last feed line winning."""
    t = last_line_per_key(trimmed(feed), "supplier_id")
    return t.select(
        "supplier_id", "supplier_name", "country", "contact_email", "contact_phone",
        parse_decimal("rating", 4, 2).alias("rating"), parse_int_truncated("lead_time_days").alias("lead_time_days"),
        "payment_terms", parse_bool_true("active").alias("active"))


def count_dropped_ids(feed: DataFrame, key: str) -> DataFrame:
    """Lines dropped because the key is missing after trimming."""
    return trimmed(feed).agg(F.count_if(F.col(key).isNull()).alias("dropped_lines"))


ORDER_HEADER_COLUMNS = ["order_id", "customer_id", "order_date", "ship_date", "ship_mode", "country", "city",
                        "state", "postal_code", "region"]


def transaction_orders(feed: DataFrame) -> DataFrame:
    """Order headers from the flat transaction feed: the last line of each order supplies the header."""
    t = last_line_per_key(trimmed(feed).select("line_no", *ORDER_HEADER_COLUMNS), "order_id")
    return t.select(
        "order_id", "customer_id", parse_day_month_year("order_date").alias("order_date"),
        parse_day_month_year("ship_date").alias("ship_date"), "ship_mode", "country", "city", "state",
        postal_code("postal_code").alias("postal_code"), "region")


def transaction_lines(feed: DataFrame) -> DataFrame:
    """Typed order lines from the flat transaction feed: one per whole-number row id, last line winning."""
    t = trimmed(feed).withColumn("row_id", parse_whole_long("row_id")).where(F.col("row_id").isNotNull())
    t = last_line_per_key(t, "row_id")
    return t.select(
        "row_id", "order_id", "product_id", parse_int_truncated("quantity").alias("quantity"),
        parse_decimal("discount", 8, 4).alias("discount"), parse_decimal("sales", 14, 4).alias("sales"),
        parse_decimal("unit_price", 14, 4).alias("unit_price"), parse_decimal("cost", 14, 4).alias("cost"),
        parse_decimal("profit", 14, 4).alias("profit"))


STOCK_COLUMNS = ["product_name", "category", "sub_category", "stock_quantity", "reorder_level", "reorder_quantity",
                 "unit_cost", "warehouse_location", "last_restock_date", "supplier_id"]


def parse_stock_feed(feed: DataFrame) -> DataFrame:
    """Typed inventory feed: one row per product id, the last line winning."""
    t = last_line_per_key(trimmed(feed), "product_id")
    return t.select(
        "product_id", "product_name", "category", "sub_category",
        parse_int_truncated("stock_quantity").alias("stock_quantity"),
        parse_int_truncated("reorder_level").alias("reorder_level"),
        parse_int_truncated("reorder_quantity").alias("reorder_quantity"),
        parse_decimal("unit_cost", 14, 4).alias("unit_cost"), "warehouse_location",
        parse_iso_date("last_restock_date").alias("last_restock_date"), "supplier_id")


CUSTOMER_FEED_COLUMNS = ["customer_id", "customer_name", "segment", "city", "state", "region", "gender", "age", "email",
                         "registration_date", "total_sales", "total_profit", "total_orders", "average_order_value",
                         "customer_segment_score"]


def parse_customers(feed: DataFrame) -> DataFrame:
    """Typed customer rows from the enriched customer feed, the last line per customer winning."""
    t = last_line_per_key(trimmed(feed), "customer_id")
    return t.select(
        "customer_id", "customer_name", "segment", "city", "state", "region", "gender",
        parse_int_truncated("age").alias("age"), "email", parse_iso_date("registration_date").alias("registration_date"),
        parse_decimal("total_sales", 14, 2).alias("total_sales"), parse_decimal("total_profit", 14, 2).alias("total_profit"),
        parse_int_truncated("total_orders").alias("total_orders"),
        parse_decimal("average_order_value", 14, 2).alias("average_order_value"), "customer_segment_score")


PRODUCT_FEED_COLUMNS = ["product_id", "product_name", "category", "sub_category", "unit_cost", "stock_quantity",
                        "supplier_id", "unit_price", "total_units_sold", "margin_percentage"]


def parse_products(feed: DataFrame) -> DataFrame:
    """Typed product rows from the consolidated product feed, the last line per product winning."""
    t = last_line_per_key(trimmed(feed), "product_id")
    return t.select(
        "product_id", "product_name", "category", "sub_category", parse_decimal("unit_cost", 14, 4).alias("unit_cost"),
        parse_int_truncated("stock_quantity").alias("stock_quantity"), "supplier_id",
        parse_decimal("unit_price", 14, 4).alias("unit_price"), parse_int_truncated("total_units_sold").alias("total_units_sold"),
        parse_decimal("margin_percentage", 8, 4).alias("margin_percentage"))


def parse_order_status(feed: DataFrame) -> DataFrame:
    """Typed status lines. A date must be written ``yyyy-mm-dd``, with or without ``hh:mm:ss``, and exist, or else is NULL."""
    written = F.col("status_date").rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$")
    return trimmed(feed).withColumn("status_date", F.when(written, F.col("status_date").try_cast("timestamp_ntz")))


def status_steps(lines: DataFrame) -> DataFrame:
    """One row per (order, status, status time) with the last line's ``updated_by``; ``is_current`` marks each order's latest step.

    A repeated step keeps its place in the history, so among steps of one time the one that was first named last is current.
    """
    steps = lines.groupBy("order_id", "status", "status_date").agg(F.max_by("updated_by", "line_no").alias("updated_by"), F.min("line_no").alias("first_line"))
    latest = steps.groupBy("order_id").agg(F.max(F.struct("status_date", "first_line")).alias("latest"))
    marked = steps.join(latest, "order_id").withColumn("is_current", F.col("first_line") == F.col("latest.first_line"))
    return marked.select("order_id", "status", "status_date", "updated_by", "is_current")
