"""The end-to-end warehouse load: change detection, clean staging, dimensions, facts, manifest.

Restartable and idempotent: every table is a versioned Parquet table (a version is visible only once
fully written), dimensions take new keys only, facts are upserted on their keys, the inventory snapshot
replaces only its own day, and the checksum manifest is saved last, so a stopped run is simply run again.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versioned import VersionedTable, insert_absent_frame, overwrite_partitions, upsert_frame
from ..session import work_dir
from ..sources.tables import SNAPSHOT_TABLES
from . import clean as C
from . import validation
from .changes import entity_checksums
from .warehouse import Warehouse, as_date

DIMENSIONS = {
    "dim_customer": ["customer_id"], "dim_supplier": ["supplier_id"], "dim_product": ["product_id"],
    "dim_order_status": ["status_code"], "dim_ship_mode": ["ship_mode_code"], "dim_date": ["date_key"],
    "dim_geography": ["geography_hash"],
}
INVENTORY_SCHEMA = ("snapshot_date_key int, product_id string, product_key bigint, supplier_key bigint, "
                    "quantity_on_hand int, stock_value decimal(18,4)")
STAGING = ["clean_customers", "clean_suppliers", "clean_products", "clean_orders", "clean_order_lines",
           "clean_status_history", "rejected_orders"]


def run_id_for(as_of: dt.date) -> str:
    return f"run-{as_of:%Y%m%d}-0200"


def load_warehouse(spark: SparkSession, source, target: str, as_of=None, force: bool = False) -> list[tuple]:
    """Load the warehouse under ``target``; returns (step, table, rows, status) report rows."""
    day = as_date(as_of)
    run_id = run_id_for(day)
    wh = Warehouse(spark, source, day, materialize=True)
    report: list[tuple] = []
    manifest = VersionedTable(spark, f"{target}/_manifest")
    current = entity_checksums(spark, wh, "9999-12-31 00:00:00").select("entity", "current_rows", "current_checksum")
    previous = manifest.read()
    if previous is not None and not force:
        diff = (current.join(previous.withColumnRenamed("current_checksum", "_old").drop("current_rows"), "entity", "full")
                .where(~F.col("current_checksum").eqNullSafe(F.col("_old"))).count())
        if diff == 0:
            return [("change_detection", "all", 0, "unchanged: transform and load skipped")]
    report.append(("change_detection", "all", current.count(), "changed" if previous is not None else "first load"))

    loaded_at = F.lit(dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")
    for entity, table in SNAPSHOT_TABLES.items():
        raw = wh.source(table).withColumn("etl_run_id", F.lit(run_id)).withColumn("etl_loaded_at", loaded_at)
        VersionedTable(spark, f"{target}/raw/{entity}").write(raw)
        report.append(("land", entity, None, "full refresh"))

    for name in STAGING:
        df = getattr(wh, name).withColumn("etl_run_id", F.lit(run_id))
        VersionedTable(spark, f"{target}/staging/{name}").write(df)
        report.append(("clean", name, None, "full refresh"))

    for name, df in (("order_lines", validation.validate_order_lines(spark, wh)), ("orders", validation.validate_orders(spark, wh))):
        VersionedTable(spark, f"{target}/quarantine/{name}").write(df.withColumn("etl_run_id", F.lit(run_id)))
        report.append(("quarantine", name, None, "rule violations"))
    report.append(("quality", "dup_customers", C.dup_customers(wh.clean_customers).count(), "duplicate groups"))
    report.append(("quality", "dup_products", C.dup_products(wh.clean_products).count(), "duplicate groups"))

    for name, keys in DIMENSIONS.items():
        t = VersionedTable(spark, f"{target}/dwh/{name}")
        incoming = getattr(wh, name)
        old = t.read()
        if old is not None and "is_current" in incoming.columns:
            current_ids = old.where(F.col("is_current")).select(*keys)
            new = incoming.join(current_ids, keys, "left_anti")
            t.write(old.unionByName(new))
        elif old is not None:
            t.write(insert_absent_frame(old, incoming, keys))
        else:
            t.write(incoming)
        report.append(("dimension", name, None, "insert new keys"))

    facts = [("fact_sales_order_line", wh.fact_sales, ["order_id", "row_id"], False),
             ("fact_status_transition", wh.fact_status_transition, ["order_id", "status_key", "status_date"], True)]
    for name, df, keys, null_safe in facts:
        t = VersionedTable(spark, f"{target}/dwh/{name}")
        incoming = df.withColumn("etl_run_id", F.lit(run_id))
        old = t.read()
        t.write(incoming if old is None else upsert_frame(old, incoming, keys, null_safe))
        report.append(("fact", name, None, "upsert"))

    overwrite_partitions(wh.fact_inventory_snapshot, f"{target}/dwh/fact_inventory_snapshot", ["snapshot_date_key"])
    report.append(("fact", "fact_inventory_snapshot", None, "replace snapshot day"))

    manifest.write(current)
    report.append(("manifest", "_manifest", None, "saved"))
    return report


def warehouse_refresh(spark: SparkSession, source, target: str | None = None, force: bool = False, as_of=None) -> DataFrame:
    """Run the whole load and return its step report with the row count of each loaded table."""
    if target is None:
        tag = hashlib.md5(f"{source}|{as_date(as_of)}".encode()).hexdigest()[:16]
        target = f"{work_dir(spark)}/salesmart/warehouse-refresh/{tag}"
    steps = load_warehouse(spark, source, target, as_of, force)
    rows = []
    for step, table, n, status in steps:
        if n is None and step in ("clean", "dimension", "fact", "land", "quarantine"):
            folder = {"clean": "staging", "land": "raw", "quarantine": "quarantine"}.get(step, "dwh")
            if table == "fact_inventory_snapshot":
                n = spark.read.schema(INVENTORY_SCHEMA).parquet(f"{target}/dwh/{table}").count()
            else:
                n = VersionedTable(spark, f"{target}/{folder}/{table}").read().count()
        rows.append((step, table, n, status))
    return spark.createDataFrame(rows, "step string, table_name string, row_count bigint, status string")
