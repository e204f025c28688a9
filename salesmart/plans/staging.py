"""Staging queries: the clean tables themselves and the reports produced while cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scalar import with_totals
from . import clean as C
from .warehouse import warehouse


def clean_customers(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Latest snapshot per customer with normalised name and e-mail keys."""
    return warehouse(spark, source, as_of).clean_customers


def clean_suppliers(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Latest snapshot per supplier with normalised name and contact e-mail."""
    return warehouse(spark, source, as_of).clean_suppliers


def clean_products(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Latest snapshot per product with a normalised name."""
    return warehouse(spark, source, as_of).clean_products


def clean_orders(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Latest snapshot per order, without the orders shipped before they were ordered."""
    return warehouse(spark, source, as_of).clean_orders


def clean_order_lines(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Latest version per order line."""
    return warehouse(spark, source, as_of).clean_order_lines


def clean_status_history(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Latest load per status-history id."""
    return warehouse(spark, source, as_of).clean_status_history


def reject_bad_dates(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Deduplicated orders quarantined because they ship before the order date."""
    return warehouse(spark, source, as_of).rejected_orders


def dup_customers(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Groups of clean customers sharing normalised name and e-mail."""
    return C.dup_customers(warehouse(spark, source, as_of).clean_customers)


def dup_products(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Groups of clean products sharing normalised name and supplier."""
    return C.dup_products(warehouse(spark, source, as_of).clean_products)


def purge_rejected_orders(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Kept and removed row counts when rejected orders are deleted with their lines and history."""
    wh = warehouse(spark, source, as_of)
    rejected = wh.rejected_orders.select("order_id").withColumn("_rej", F.lit(True))

    def split(name: str, df: DataFrame) -> DataFrame:
        flagged = df.select("order_id").join(rejected, "order_id", "left")
        return flagged.agg(
            F.count_if(F.col("_rej").isNull()).alias("kept_rows"),
            F.count_if(F.col("_rej").isNotNull()).alias("removed_rows"),
        ).select(F.lit(name).alias("table_name"), "kept_rows", "removed_rows")

    kept = wh.clean_orders.agg(F.count(F.lit(1)).alias("kept_rows"))
    removed = wh.rejected_orders.agg(F.count(F.lit(1)).alias("removed_rows"))
    orders = (with_totals(kept, removed)
              .select(F.lit("orders").alias("table_name"), "kept_rows", "removed_rows"))
    out = orders.unionByName(split("order_lines", wh.clean_order_lines)).unionByName(
        split("status_history", wh.clean_status_history))
    return out.select("table_name", F.col("kept_rows").cast("bigint"), F.col("removed_rows").cast("bigint"))
