"""Write-side jobs: the table writes that go with the queries (imports, merges, audit, periods, exports).

Every target is a :class:`VersionedTable` (a version becomes visible only once fully written), so each
job can be re-run after a stop and readers always see a complete table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scd import scd2_merge
from ..operators.versioned import VersionedTable, upsert_frame
from ..sources import documents as docs
from ..sources import feeds, sinks
from . import changes, erp
from .clean import LINE_COLUMNS, latest_lines
from .warehouse import as_date, warehouse


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint, status string")


def import_supplier_feed_job(spark: SparkSession, source, target: str, as_of=None) -> DataFrame:
    """Upsert the typed supplier feed into ``target/suppliers`` by supplier id; report dropped lines."""
    raw = warehouse(spark, source, as_of).source("supplier_feed")
    t = VersionedTable(spark, f"{target}/suppliers")
    t.upsert(feeds.parse_suppliers(raw), ["supplier_id"])
    dropped = feeds.count_dropped_ids(raw, "supplier_id").first()[0]
    return _report(spark, [("suppliers", t.read().count(), "upserted"), ("supplier_feed", dropped, "lines dropped: no id")])


def import_transaction_feed_job(spark: SparkSession, source, target: str, as_of=None) -> DataFrame:
    """Upsert the orders and lines split from one transaction feed into ``target/orders`` and ``target/order_lines``."""
    raw = warehouse(spark, source, as_of).source("transaction_feed")
    orders, lines = VersionedTable(spark, f"{target}/orders"), VersionedTable(spark, f"{target}/order_lines")
    orders.upsert(feeds.transaction_orders(raw), ["order_id"])
    lines.upsert(feeds.transaction_lines(raw), ["row_id"])
    return _report(spark, [("orders", orders.read().count(), "upserted"), ("order_lines", lines.read().count(), "upserted")])


def land_order_documents_job(spark: SparkSession, source, target: str, as_of=None) -> DataFrame:
    """Land orders, lines and history of one document set in one run (each as a new table version)."""
    d = warehouse(spark, source, as_of).source("order_documents")
    out = []
    for name, df in (("orders", docs.document_orders(d)), ("order_lines", docs.document_lines(d)),
                     ("status_history", docs.document_history(d))):
        t = VersionedTable(spark, f"{target}/{name}")
        t.write(df)
        out.append((name, t.read().count(), "landed"))
    return _report(spark, out)


def apply_line_batches(spark: SparkSession, source, target: str, as_of=None) -> DataFrame:
    """Apply each load run's order lines, in run order, as an upsert batch onto ``target/order_lines``.

    Each applied batch is a new table version and its run id is recorded in ``target/_applied`` in the
    same step, so a stopped job resumes at the first batch not yet applied. Run ids are few (one per
    nightly load), so only that list is brought to the driver.
    """
    snaps = warehouse(spark, source, as_of).source("order_line_snapshots").where(F.col("row_id").isNotNull())
    lines = VersionedTable(spark, f"{target}/order_lines")
    applied_t = VersionedTable(spark, f"{target}/_applied")
    done = applied_t.read()
    done_runs = set() if done is None else {r[0] for r in done.collect()}
    runs = [r[0] for r in snaps.select("etl_run_id").distinct().collect()]
    runs.sort(key=lambda r: (r is not None, r or ""))
    for run in runs:
        key = run if run is not None else "<none>"
        if key in done_runs:
            continue
        batch = snaps.where(F.col("etl_run_id").eqNullSafe(F.lit(run)))
        incoming = latest_lines(batch).select(*LINE_COLUMNS, F.col("etl_run_id").alias("applied_run_id"))
        current = lines.read()
        lines.write(incoming if current is None else upsert_frame(current, incoming, ["row_id"]))
        done_runs.add(key)
        applied_t.write(spark.createDataFrame([(r,) for r in sorted(done_runs)], "run_id string"))
    return lines.read()


def seed_periods_job(spark: SparkSession, source, target: str, as_of=None) -> DataFrame:
    """Write the accounting periods after seeding the previous (closed) and current (open) month."""
    t = VersionedTable(spark, f"{target}/fiscal_periods")
    current = t.read()
    base = current if current is not None else warehouse(spark, source, as_of).source("fiscal_periods")
    t.write(upsert_frame(base, erp.accounting_periods_for(spark, as_date(as_of)), ["period_code"]))
    return t.read()


def sync_status_job(spark: SparkSession, source, target: str, as_of=None) -> DataFrame:
    """Write the deduplicated orders with their current status taken from the latest history row."""
    wh = warehouse(spark, source, as_of)
    synced = erp.sync_current_status(spark, wh, as_of).select("order_id", F.col("current_status").alias("_new"))
    orders = wh.dedup_orders.join(synced, "order_id").withColumn("current_status", F.col("_new")).drop("_new")
    t = VersionedTable(spark, f"{target}/orders")
    t.write(orders)
    return t.read()


def append_customer_audit(spark: SparkSession, source, target: str, actor: str = "etl", request_id: str | None = None,
                          source_service: str = "warehouse", cutoff=changes.DEFAULT_CUTOFF, as_of=None) -> DataFrame:
    """Append the customer change audit rows to ``target/audit_log`` with actor, request id and service."""
    rows = changes.customer_change_audit(spark, source, cutoff, as_of)
    stamped = rows.select(
        "entity_type", "entity_id", "action", "before_state", "after_state",
        F.lit(actor).alias("actor_username"), F.lit(request_id).cast("string").alias("request_id"),
        F.lit(source_service).alias("source_service"),
        F.lit(dt.datetime.combine(as_date(as_of), dt.time())).cast("timestamp_ntz").alias("created_at"))
    t = VersionedTable(spark, f"{target}/audit_log")
    current = t.read()
    if current is not None:  # a repeated run adds nothing twice
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in stamped.columns]
        stamped = current.unionByName(stamped.alias("new").join(current.alias("old"), same, "left_anti"))
    t.write(stamped)
    return t.read()


def customer_scd2_job(spark: SparkSession, source, target: str, as_of=None) -> DataFrame:
    """Merge the clean customers into a type-2 customer dimension: close changed rows, add new versions."""
    wh = warehouse(spark, source, as_of)
    ts = dt.datetime.combine(as_date(as_of), dt.time())
    incoming = wh.dim_customer
    t = VersionedTable(spark, f"{target}/dim_customer_history")
    current = t.read()
    merged = incoming if current is None else scd2_merge(current, incoming, "customer_id", "customer_hash", ts)
    t.write(merged)
    return t.read()


def export_audit_csv_job(spark: SparkSession, source, path: str, as_of=None) -> None:
    """Write the audit log as one CSV file with a header line, newest rows first."""
    audit = warehouse(spark, source, as_of).source("audit_trail")
    lines = erp.audit_csv_lines(audit).join(audit.select("audit_id", "created_at"), "audit_id")
    sinks.write_audit_csv(lines, path, erp.AUDIT_EXPORT_COLUMNS)


def purge_rejected_orders_job(spark: SparkSession, source, target: str, as_of=None) -> DataFrame:
    """Delete rejected orders with their lines and history: write the kept tables and quarantine the rest."""
    wh = warehouse(spark, source, as_of)
    rejected = wh.rejected_orders.select("order_id")
    out = []
    VersionedTable(spark, f"{target}/orders").write(wh.clean_orders)
    VersionedTable(spark, f"{target}/quarantine/orders").write(wh.dedup_orders.join(rejected, "order_id", "left_semi"))
    for name, df in (("order_lines", wh.clean_order_lines), ("status_history", wh.clean_status_history)):
        VersionedTable(spark, f"{target}/{name}").write(df.join(rejected, df["order_id"] == rejected["order_id"], "left_anti"))
        VersionedTable(spark, f"{target}/quarantine/{name}").write(df.join(rejected, "order_id", "left_semi"))
    for name in ("orders", "order_lines", "status_history"):
        kept = VersionedTable(spark, f"{target}/{name}").read().count()
        removed = VersionedTable(spark, f"{target}/quarantine/{name}").read().count()
        out.append((name, kept, f"removed {removed}"))
    return _report(spark, out)
