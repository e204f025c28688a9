"""The purchasing view of the warehouse: what suppliers' products bring in, how reliably they ship, what to reorder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import ratio_pct, stable_key
from ..operators.ranking import global_rank
from .warehouse import run_date, warehouse


def date_of_key(key: str) -> Column:
    """The date of an integer YYYYMMDD."""
    k = F.col(key)
    return F.make_date((k / 10000).cast("int"), (k / 100).cast("int") % 100, k % 100)


def number_or_zero(column: str, kind: str) -> Column:
    return F.coalesce(F.col(column).cast(kind), F.lit(0).cast(kind)).alias(column)


def supplier_performance(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per supplier: products, stock-outs, and the orders, revenue, profit and margin of its products."""
    wh = warehouse(spark, source, as_of)
    stock = wh.clean_products.groupBy("supplier_id").agg(
        F.count("*").alias("products"), F.count_if(F.col("stock_quantity") <= 0).alias("out_of_stock_products"),
        F.count_if(F.col("stock_quantity") < 10).alias("low_stock_products"))
    sold = wh.fact_sales.where("supplier_key is not null").groupBy("supplier_key").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("revenue"), F.sum("profit_amount").alias("profit"))
    suppliers = wh.clean_suppliers.select("supplier_id", "supplier_name", "country", stable_key("supplier_id").alias("supplier_key"))
    both = suppliers.join(stock, "supplier_id", "left").join(sold, "supplier_key", "left")
    counts = ("products", "out_of_stock_products", "low_stock_products", "orders", "quantity")
    return both.select(
        "supplier_id", "supplier_name", "country", *(number_or_zero(c, "bigint") for c in counts),
        number_or_zero("revenue", "double"), number_or_zero("profit", "double"),
        ratio_pct(F.coalesce("profit", F.lit(0)), F.col("revenue")).alias("margin_pct"))


def supplier_lead_time_performance(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Suppliers ranked by the share of orders shipped within their promised lead time.

    An order with several lines of one supplier counts once for it. A missing or negative promise gives no rate.
    """
    wh = warehouse(spark, source, as_of)
    shipped = wh.fact_sales.where("supplier_key is not null and order_date_key is not null and ship_date_key is not null")
    shipped = shipped.select("supplier_key", "order_id", "order_date_key", "ship_date_key").distinct()
    suppliers = wh.clean_suppliers.select("supplier_id", "supplier_name", "lead_time_days", stable_key("supplier_id").alias("supplier_key"))
    # counted per number of days first, so that a supplier with very many orders is a few rows in the join
    days = shipped.groupBy("supplier_key", F.datediff(date_of_key("ship_date_key"), date_of_key("order_date_key")).alias("days")).agg(F.count("*").alias("n"))
    per_supplier = suppliers.join(days, "supplier_key", "left").groupBy("supplier_id", "supplier_name", "lead_time_days").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("shipments"), (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("avg_days"),
        F.max("days").alias("max_days"), F.coalesce(F.sum(F.when(F.col("days") > F.col("lead_time_days"), F.col("n"))), F.lit(0)).alias("late"))
    late = F.when(F.col("lead_time_days") >= 0, F.col("late"))
    rated = per_supplier.withColumn("late_shipments", late).withColumn(
        "on_time_rate", F.when(F.col("shipments") > 0, (F.col("shipments") - F.col("late_shipments")) / F.col("shipments")))
    ranked = global_rank(rated, [F.col("on_time_rate").desc_nulls_last(), F.col("avg_days").asc_nulls_last(), F.col("supplier_id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "supplier_id", "supplier_name", "lead_time_days", "shipments", "avg_days",
                         "max_days", "late_shipments", "on_time_rate")


def replenishment_plan(spark: SparkSession, source, as_of=None, days: int = 30) -> DataFrame:
    """Products at or below their reorder level: what to order, its cost and arrival, and how long the stock lasts.

    The pace of sales is that of the ``days`` before the run date.
    """
    wh = warehouse(spark, source, as_of)
    today = run_date(wh, as_of)
    start, end = (int(d.strftime("%Y%m%d")) for d in (today - dt.timedelta(days=days), today))
    due = wh.latest_products.where("stock_quantity <= reorder_level")
    sold = wh.fact_sales.where(f"order_date_key >= {start} and order_date_key < {end} and product_key is not null")
    sold = sold.groupBy("product_key").agg(F.sum("quantity").alias("units_sold"))
    suppliers = wh.clean_suppliers.select("supplier_id", "supplier_name", "lead_time_days")
    plan = due.withColumn("product_key", stable_key("product_id")).join(sold, "product_key", "left").join(suppliers, "supplier_id", "left")
    return plan.select(
        "product_id", "product_name", "warehouse_location", "supplier_id", "supplier_name", "lead_time_days", "stock_quantity",
        "reorder_level", "reorder_quantity",
        (F.col("reorder_quantity").cast("decimal(10,0)") * F.col("unit_cost")).cast("decimal(18,4)").alias("order_cost"),
        F.when(F.col("lead_time_days") >= 0, F.date_add(F.lit(today), F.col("lead_time_days"))).alias("expected_date"),
        number_or_zero("units_sold", "bigint"),
        F.when(F.col("units_sold") > 0, F.col("stock_quantity").cast("double") * days / F.col("units_sold")).alias("days_of_cover"))
