"""Import jobs: CSV feeds and fetched order documents typed into ERP tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import documents as docs
from ..sources import feeds
from .warehouse import run_date, warehouse


def import_supplier_feed(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Supplier feed typed: one row per supplier id, the last line winning."""
    return feeds.parse_suppliers(warehouse(spark, source, as_of).source("supplier_feed"))


def import_transaction_orders(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Order headers split from the flat transaction feed."""
    return feeds.transaction_orders(warehouse(spark, source, as_of).source("transaction_feed"))


def import_transaction_lines(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Order lines split from the flat transaction feed."""
    return feeds.transaction_lines(warehouse(spark, source, as_of).source("transaction_feed"))


OVERLAY_COLUMNS = feeds.STOCK_COLUMNS


def _catalogue(wh) -> DataFrame:
    a = wh.latest_products
    return a.select("product_id", "product_name", "category", "sub_category", "unit_cost", "unit_price",
                    "supplier_id", "stock_quantity", "reorder_level", "reorder_quantity", "warehouse_location",
                    F.lit(None).cast("date").alias("last_restock_date"),
                    F.col("updated_at").alias("source_updated_at"))


OUTPUT = ["product_id", "product_name", "category", "sub_category", "unit_cost", "unit_price", "supplier_id",
          "stock_quantity", "reorder_level", "reorder_quantity", "warehouse_location", "last_restock_date"]


def overlay_stock_feed(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Catalogue overlaid by the inventory feed: a product in the feed takes the feed's values, NULLs included."""
    wh = warehouse(spark, source, as_of)
    a = _catalogue(wh).alias("a")
    b = feeds.parse_stock_feed(wh.source("stock_feed")).withColumn("_in_b", F.lit(True)).alias("b")
    j = a.join(b, F.col("a.product_id") == F.col("b.product_id"), "full")
    in_b = F.col("b._in_b").isNotNull()
    cols = {"product_id": F.coalesce(F.col("a.product_id"), F.col("b.product_id")), "unit_price": F.col("a.unit_price")}
    for c in OVERLAY_COLUMNS:
        cols[c] = F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}"))
    return j.select(*[cols[c].alias(c) for c in OUTPUT])


def patch_stock_feed(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Inventory feed as a partial update: present feed values replace, absent ones keep the old value."""
    wh = warehouse(spark, source, as_of)
    day = run_date(wh, as_of)
    a = _catalogue(wh).alias("a")
    b = feeds.parse_stock_feed(wh.source("stock_feed")).withColumn("_in_b", F.lit(True)).alias("b")
    j = a.join(b, F.col("a.product_id") == F.col("b.product_id"), "left")
    in_b = F.col("b._in_b").isNotNull()
    cols = {"product_id": F.col("a.product_id"), "unit_price": F.col("a.unit_price")}
    for c in OVERLAY_COLUMNS:
        cols[c] = F.when(in_b, F.coalesce(F.col(f"b.{c}"), F.col(f"a.{c}"))).otherwise(F.col(f"a.{c}"))
    stamp = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    return j.select(*[cols[c].alias(c) for c in OUTPUT],
                    F.when(in_b, stamp).otherwise(F.col("a.source_updated_at")).alias("updated_at"))


def flatten_document_orders(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Order headers from the latest fetched document of each order."""
    return docs.document_orders(warehouse(spark, source, as_of).source("order_documents"))


def flatten_document_lines(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Order lines exploded from the chosen documents, inheriting the order id."""
    return docs.document_lines(warehouse(spark, source, as_of).source("order_documents"))


def flatten_document_history(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Status history exploded from the chosen documents with a stable synthetic id."""
    return docs.document_history(warehouse(spark, source, as_of).source("order_documents"))
