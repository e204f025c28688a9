"""Whether customers come back: monthly retention and cohorts by month of first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .warehouse import warehouse


def customer_months(spark: SparkSession, source, as_of=None) -> DataFrame:
    """(customer_key, month, revenue) of every calendar month in which a known customer ordered."""
    lines = warehouse(spark, source, as_of).sales_wide.where("customer_found and full_date is not null")
    month = F.trunc("full_date", "month").alias("month")
    return lines.groupBy("customer_key", month).agg(F.sum("sales_amount").alias("revenue"))


def monthly_customer_retention(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per month: its customers, and how many of them order again in the next; unknown for the latest month."""
    by_customer = Window.partitionBy("customer_key").orderBy("month")  # a customer has one row a month
    active = customer_months(spark, source, as_of).withColumn("next", F.lead("month").over(by_customer))
    months = active.groupBy("month").agg(
        F.count("*").alias("customers"), F.count_if(F.col("next") == F.add_months("month", 1)).alias("retained"))
    months = months.withColumn("latest", F.max("month").over(Window.partitionBy()))  # one row a month
    retained = F.when(F.col("month") < F.col("latest"), F.col("retained"))
    return months.select("month", "customers", retained.alias("retained_customers"), (retained / F.col("customers")).alias("retention_rate"))


def customer_cohorts(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per month of first order and month since: the cohort's customers, how many of them buy, and their revenue.

    Months without any activity of the cohort are listed too, up to the latest month with sales.
    """
    first = F.min("month").over(Window.partitionBy("customer_key")).alias("cohort_month")
    active = customer_months(spark, source, as_of).select("month", "revenue", first)
    active = active.groupBy("cohort_month", F.col("month").alias("sales_month")).agg(
        F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    # from here on there is one row for each pair of months
    own = active.withColumn("latest", F.max("sales_month").over(Window.partitionBy())).where("sales_month = cohort_month")
    frame = own.select("cohort_month", F.col("active").alias("cohort_customers"),
                       F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("sales_month"))
    out = frame.join(active, ["cohort_month", "sales_month"], "left")
    customers = F.coalesce("active", F.lit(0))
    return out.select(
        "cohort_month", "sales_month", F.months_between("sales_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_customers", customers.alias("active_customers"), (customers / F.col("cohort_customers")).alias("active_share"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
