"""Sales by the segment that customers belonged to when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .changes import customer_scd2_history
from .warehouse import warehouse


def segment_on_day(days: DataFrame, versions: DataFrame) -> DataFrame:
    """``days`` (customer_id, full_date, ...) with ``segment_then``, from the version in force at the end of the day.

    Days before a customer's first version take that one; without a date or a version the segment is NULL. Days and
    versions are put in one order of time, so each is read once and none are paired up. ``days`` has one row per
    customer and day, which bounds the rows of the busiest customer.
    """
    midnight = F.date_add("full_date", 1).cast("timestamp_ntz")
    kept = [c for c in days.columns if c != "customer_id"]
    asked = days.select("customer_id", midnight.alias("at"), F.struct(*kept).alias("day"))
    known = versions.select("customer_id", F.col("valid_from").alias("at"), F.struct("segment").alias("version"))
    both = asked.unionByName(known, allowMissingColumns=True)
    # a version that starts at the midnight after a day is not in force on it yet
    order = Window.partitionBy("customer_id").orderBy("at", F.col("day").isNull())
    last = F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("version", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    found = both.withColumn("then", F.when(F.col("at").isNotNull(), F.coalesce(last, first))).where("day is not null")
    return found.select("customer_id", "day.*", F.col("then.segment").alias("segment_then"))


def segment_sales_history(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Customers, orders, revenue and profit by year, the customer's segment at the time, and today's."""
    wh = warehouse(spark, source, as_of)
    # an order has one customer and one date, so orders counted per customer and day add up
    lines = wh.sales_wide.where("customer_found").groupBy("customer_key", "full_date", "order_id").agg(F.sum("sales_amount").alias("revenue"), F.sum("profit_amount").alias("profit"))
    days = lines.groupBy("customer_key", "full_date").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    customers = wh.dim_customer.select("customer_key", "customer_id", F.col("segment").alias("segment_now"))
    dated = segment_on_day(days.join(customers, "customer_key").drop("customer_key"), customer_scd2_history(spark, wh))
    groups = dated.groupBy(F.year("full_date").alias("year"), "segment_then", "segment_now")
    return groups.agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("orders").alias("orders"),
        *(F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in ("revenue", "profit")))
