"""Clean staging: latest version per natural key, normalised matching keys, bad-date rejection.

Tie rule everywhere: latest timestamp (NULL first or last as stated), then later ``etl_loaded_at``,
then the greatest whole row; exact repeats therefore count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import normalized
from ..operators.dedup import latest_per_key

FIRST, LAST = "first", "last"


def latest_customers(snapshots: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return latest_per_key(snapshots, ["customer_id"], [("updated_at", FIRST), ("etl_loaded_at", LAST)], columns=columns)


def clean_customers(snapshots: DataFrame) -> DataFrame:
    """One row per customer: its latest snapshot (a NULL ``updated_at`` wins) with normalised name/email."""
    w = latest_customers(snapshots, ["customer_id", "customer_name", "segment", "city", "state", "region", "email", "updated_at"])
    return w.select(
        "customer_id", "customer_name", normalized("customer_name").alias("customer_name_normalized"),
        "segment", "city", "state", "region", "email", normalized("email").alias("email_normalized"),
        F.col("updated_at").alias("source_updated_at"))


def clean_suppliers(snapshots: DataFrame) -> DataFrame:
    """One row per supplier: its latest snapshot (a NULL ``updated_at`` loses); phone and terms dropped."""
    w = latest_per_key(snapshots, ["supplier_id"], [("updated_at", LAST), ("etl_loaded_at", LAST)])
    return w.select(
        "supplier_id", "supplier_name", normalized("supplier_name").alias("supplier_name_normalized"),
        "country", "contact_email", normalized("contact_email").alias("contact_email_normalized"),
        "rating", "lead_time_days", "active", F.col("updated_at").alias("source_updated_at"))


def latest_products(snapshots: DataFrame) -> DataFrame:
    """The winning snapshot row of each product, all columns."""
    return latest_per_key(snapshots, ["product_id"], [("updated_at", FIRST), ("etl_loaded_at", LAST)])


def clean_products_from_latest(w: DataFrame) -> DataFrame:
    return w.select(
        "product_id", "product_name", normalized("product_name").alias("product_name_normalized"),
        "category", "sub_category", "unit_cost", "unit_price", "supplier_id", "stock_quantity",
        F.col("updated_at").alias("source_updated_at"))


def clean_products(snapshots: DataFrame) -> DataFrame:
    """One row per product: its latest snapshot (a NULL ``updated_at`` wins) with a normalised name."""
    return clean_products_from_latest(latest_products(snapshots))


ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "ship_date", "current_status", "ship_mode",
                 "country", "city", "state", "postal_code", "region"]


def dedup_orders(snapshots: DataFrame) -> DataFrame:
    """One row per order: its latest snapshot (a NULL ``updated_at`` wins), before bad-date rejection."""
    w = latest_per_key(snapshots, ["order_id"], [("updated_at", FIRST), ("etl_loaded_at", LAST)], columns=[*ORDER_COLUMNS, "updated_at"])
    return w.select(*ORDER_COLUMNS, F.col("updated_at").alias("source_updated_at"))


def ships_before_order() -> F.Column:
    return F.col("order_date").isNotNull() & F.col("ship_date").isNotNull() & (F.col("ship_date") < F.col("order_date"))


def clean_orders(deduped: DataFrame) -> DataFrame:
    """Deduplicated orders minus those shipped before they were ordered."""
    return deduped.where(~ships_before_order())


def reject_bad_dates(deduped: DataFrame) -> DataFrame:
    """The quarantined orders: shipped strictly before the order date."""
    return deduped.where(ships_before_order()).select(
        "order_id", "order_date", "ship_date",
        F.datediff("order_date", "ship_date").cast("int").alias("days_early"))


LINE_COLUMNS = ["row_id", "order_id", "product_id", "quantity", "discount", "sales", "unit_price", "cost", "profit"]


def latest_lines(snapshots: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return latest_per_key(snapshots, ["row_id"], [("updated_at", LAST), ("etl_loaded_at", LAST)], columns=columns)


def clean_order_lines(snapshots: DataFrame) -> DataFrame:
    """One row per row_id: the latest version (a NULL ``updated_at`` loses), values unchanged."""
    return latest_lines(snapshots, [*LINE_COLUMNS, "updated_at"]).select(*LINE_COLUMNS, F.col("updated_at").alias("source_updated_at"))


def clean_status_history(history: DataFrame) -> DataFrame:
    """One row per history id: its latest load (a NULL ``created_at`` loses), values unchanged."""
    w = latest_per_key(history, ["id"], [("created_at", LAST), ("etl_loaded_at", LAST)],
                       columns=["id", "order_id", "status", "status_date", "updated_by", "created_at"])
    return w.select("id", "order_id", "status", "status_date", "updated_by",
                    F.col("created_at").alias("source_updated_at"))


def dup_customers(clean: DataFrame) -> DataFrame:
    """Groups of customers sharing normalised name and e-mail (NULL e-mail as ''); counted, not removed."""
    return (clean.groupBy("customer_name_normalized",
                          F.coalesce("email_normalized", F.lit("")).alias("email_key"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .where(F.col("customer_count") > 1))


def dup_products(clean: DataFrame) -> DataFrame:
    """Groups of products sharing normalised name and supplier id (NULL as ''); counted, not removed."""
    return (clean.groupBy("product_name_normalized",
                          F.coalesce("supplier_id", F.lit("")).alias("supplier_key"))
            .agg(F.count(F.lit(1)).alias("product_count"))
            .where(F.col("product_count") > 1))
