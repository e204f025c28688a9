"""Explicit schemas of the raw ERP tables and a reader for them.

Nothing is inferred: each table is read with its declared schema so a drifted file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, B, I, L = T.StringType(), T.DateType(), T.BooleanType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()
MONEY, RATE, RATING = T.DecimalType(14, 4), T.DecimalType(8, 4), T.DecimalType(4, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ETL = (("etl_loaded_at", TS), ("etl_run_id", S))

SCHEMAS: dict[str, T.StructType] = {
    "supplier_snapshots": _schema(
        ("supplier_id", S), ("supplier_name", S), ("country", S), ("contact_email", S), ("contact_phone", S),
        ("rating", RATING), ("lead_time_days", I), ("payment_terms", S), ("active", B),
        ("created_at", TS), ("updated_at", TS), *ETL),
    "supplier_feed": _schema(
        ("line_no", L), ("supplier_id", S), ("supplier_name", S), ("country", S), ("contact_email", S),
        ("contact_phone", S), ("rating", S), ("lead_time_days", S), ("payment_terms", S), ("active", S)),
    "fiscal_periods": _schema(
        ("period_code", S), ("start_date", D), ("end_date", D), ("status", S), ("closed_at", TS)),
    "customer_snapshots": _schema(
        ("customer_id", S), ("customer_name", S), ("segment", S), ("city", S), ("state", S), ("region", S),
        ("email", S), ("country", S), ("postal_code", S), ("created_at", TS), ("updated_at", TS), *ETL),
    "product_snapshots": _schema(
        ("product_id", S), ("product_name", S), ("category", S), ("sub_category", S), ("unit_cost", MONEY),
        ("unit_price", MONEY), ("supplier_id", S), ("stock_quantity", I), ("reorder_level", I),
        ("reorder_quantity", I), ("warehouse_location", S), ("created_at", TS), ("updated_at", TS), *ETL),
    "stock_feed": _schema(
        ("line_no", L), ("product_id", S), ("product_name", S), ("category", S), ("sub_category", S),
        ("stock_quantity", S), ("reorder_level", S), ("reorder_quantity", S), ("unit_cost", S),
        ("warehouse_location", S), ("last_restock_date", S), ("supplier_id", S)),
    "order_snapshots": _schema(
        ("order_id", S), ("customer_id", S), ("order_date", D), ("ship_date", D), ("current_status", S),
        ("ship_mode", S), ("country", S), ("city", S), ("state", S), ("postal_code", S), ("region", S),
        ("created_at", TS), ("updated_at", TS), *ETL),
    "order_line_snapshots": _schema(
        ("row_id", L), ("order_id", S), ("product_id", S), ("quantity", I), ("discount", RATE),
        ("sales", MONEY), ("unit_price", MONEY), ("cost", MONEY), ("profit", MONEY),
        ("created_at", TS), ("updated_at", TS), *ETL),
    "status_history": _schema(
        ("id", L), ("order_id", S), ("status", S), ("status_date", TS), ("updated_by", S),
        ("created_at", TS), *ETL),
    "transaction_feed": _schema(
        ("line_no", L), ("row_id", S), ("order_id", S), ("order_date", S), ("ship_date", S), ("ship_mode", S),
        ("customer_id", S), ("country", S), ("city", S), ("state", S), ("postal_code", S), ("region", S),
        ("product_id", S), ("quantity", S), ("discount", S), ("sales", S), ("unit_price", S), ("cost", S),
        ("profit", S)),
    "audit_trail": _schema(
        ("audit_id", L), ("entity_type", S), ("entity_id", S), ("action", S), ("before_state", S),
        ("after_state", S), ("actor_user_id", L), ("actor_username", S), ("request_id", S),
        ("source_service", S), ("created_at", TS)),
    "customer_feed": _schema(
        ("line_no", L), ("customer_id", S), ("customer_name", S), ("segment", S), ("city", S), ("state", S), ("region", S),
        ("gender", S), ("age", S), ("email", S), ("registration_date", S), ("total_sales", S), ("total_profit", S),
        ("total_orders", S), ("average_order_value", S), ("customer_segment_score", S)),
    "product_feed": _schema(
        ("line_no", L), ("product_id", S), ("product_name", S), ("category", S), ("sub_category", S), ("unit_cost", S),
        ("stock_quantity", S), ("supplier_id", S), ("unit_price", S), ("total_units_sold", S), ("margin_percentage", S)),
    "order_status_feed": _schema(
        ("line_no", L), ("order_id", S), ("status", S), ("status_date", S), ("updated_by", S)),
    "access_records": _schema(
        ("record_id", L), ("record_type", S), ("user_id", L), ("role_id", L), ("permission_id", L), ("username", S),
        ("full_name", S), ("is_active", B), ("role_code", S), ("role_name", S), ("permission_code", S),
        ("permission_name", S), ("created_at", TS), ("updated_at", TS)),
}

ORDER_HEADER = T.StructType([
    T.StructField(n, t) for n, t in (
        ("order_id", S), ("customer_id", S), ("order_date", D), ("ship_date", D), ("current_status", S),
        ("ship_mode", S), ("country", S), ("city", S), ("state", S), ("postal_code", S), ("region", S),
        ("updated_at", TS))])
DOCUMENT_LINE = T.StructType([
    T.StructField(n, t) for n, t in (
        ("row_id", L), ("product_id", S), ("quantity", I), ("discount", RATE), ("sales", MONEY),
        ("unit_price", MONEY), ("cost", MONEY), ("profit", MONEY))])
DOCUMENT_STATUS = T.StructType([
    T.StructField(n, t) for n, t in (("status", S), ("status_date", TS), ("updated_by", S))])
SCHEMAS["order_documents"] = T.StructType([
    T.StructField("doc_id", L), T.StructField("fetched_at", TS), T.StructField("order", ORDER_HEADER),
    T.StructField("lines", T.ArrayType(DOCUMENT_LINE)), T.StructField("status_history", T.ArrayType(DOCUMENT_STATUS)),
])

SNAPSHOT_TABLES = {
    "customers": "customer_snapshots",
    "suppliers": "supplier_snapshots",
    "products": "product_snapshots",
    "orders": "order_snapshots",
    "order_lines": "order_line_snapshots",
    "status_history": "status_history",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (Parquet) with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
