"""Customers, orders and revenue of any period, counted exactly from two small tables.

A customer who buys on several days of a period counts once. For that, each day a customer buys is stored with the
next such day, and customers with the same two days are counted together. In a period, every customer has exactly one
buying day whose next one lies outside. So the period's customers are a sum over pairs of days, whose number depends
on the length of the sales history and not on the number of sales.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .warehouse import Warehouse, as_date, warehouse

NEVER = dt.date(9999, 12, 31)


def returns(wh: Warehouse) -> DataFrame:
    """(full_date, next_date, customers): how many customers bought on a day and next on another, or never again."""

    def build() -> DataFrame:
        days = wh.sales_wide.where("full_date is not null and customer_key is not null").select("customer_key", "full_date").distinct()
        following = F.lead("full_date", 1, NEVER).over(Window.partitionBy("customer_key").orderBy("full_date"))
        return days.withColumn("next_date", following).groupBy("full_date", "next_date").agg(F.count("*").alias("customers"))

    return wh.table("customer_returns", build)


def daily_totals(wh: Warehouse) -> DataFrame:
    """(full_date, orders, revenue) of each day with sales; an order has one date, so its days add up."""

    def build() -> DataFrame:
        orders = wh.sales_wide.where("full_date is not null").groupBy("full_date", "order_id").agg(F.sum("sales_amount").alias("revenue"))
        return orders.groupBy("full_date").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))

    return wh.table("daily_totals", build)


def period_activity(spark: SparkSession, source, first_day=None, last_day=None, as_of=None) -> DataFrame:
    """Customers, orders and revenue from one day to another, both included; without days, of the whole history."""
    wh = warehouse(spark, source, as_of)
    first, last = F.lit(as_date(first_day, dt.date.min)), F.lit(as_date(last_day, NEVER - dt.timedelta(days=1)))
    customers = returns(wh).where(F.col("full_date").between(first, last) & (F.col("next_date") > last)).agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"))
    totals = daily_totals(wh).where(F.col("full_date").between(first, last)).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    return customers.crossJoin(totals)  # one row each


def rolling_activity(spark: SparkSession, source, windows: Sequence[int] = (30, 60, 90), as_of=None) -> DataFrame:
    """For every day of the sales history, the customers, orders and revenue of the days before it and that day.

    A buying day counts its customer in from that day on, until the window has passed or the customer buys again.
    """
    wh = warehouse(spark, source, as_of)
    span = daily_totals(wh).agg(F.min("full_date").alias("first"), F.max("full_date").alias("last")).where("first is not null")
    sizes = F.explode(F.array(*(F.lit(int(w)) for w in windows))).alias("window_days")
    days = span.select(F.explode(F.sequence("first", "last")).alias("full_date")).select("full_date", sizes)

    gone = F.date_add("full_date", F.col("window_days") + 1)
    nothing = F.lit(0).cast("decimal(38,4)")
    customers = returns(wh).select("*", sizes).select("window_days", F.explode(F.array(
        F.struct("full_date", F.col("customers").alias("change")),
        F.struct(F.least(gone, "next_date").alias("full_date"), (-F.col("customers")).alias("change")))).alias("c"))
    customers = customers.select("window_days", "c.full_date", F.col("c.change").alias("customers"), F.lit(0).cast("long").alias("orders"), nothing.alias("revenue"))
    revenue = F.coalesce("revenue", nothing).cast("decimal(38,4)")
    totals = daily_totals(wh).select("full_date", "orders", revenue.alias("revenue"), sizes)
    both = totals.select("window_days", "full_date", F.lit(0).cast("long").alias("customers"), "orders", "revenue").unionByName(
        totals.select("window_days", gone.alias("full_date"), F.lit(0).cast("long").alias("customers"), (-F.col("orders")).alias("orders"), (-F.col("revenue")).alias("revenue")))
    changes = customers.unionByName(both).groupBy("window_days", "full_date").agg(*(F.sum(c).alias(c) for c in ("customers", "orders", "revenue")))

    so_far = Window.partitionBy("window_days").orderBy("full_date")
    running = days.join(cut_lineage(changes), ["window_days", "full_date"], "left").select(
        "full_date", "window_days", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("customers", "orders", "revenue")))
    return running.select("full_date", "window_days", F.col("customers").cast("long"), F.col("orders").cast("long"), F.col("revenue").cast("double"))
