"""The sales fact brought up to date in place of a full reload.

The table lies in one folder per month of order date. A load finds the orders that changed since the last one,
compares only their lines with what is stored, and writes new folders for the months that gain or change lines.
A short list says which folder holds each month; it is replaced once all new folders are written, so readers see
the state before a load or after it, and a load that was stopped is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versioned import VersionedTable
from ..session import cut_lineage, new_run_dir
from .changes import DEFAULT_CUTOFF
from .order_changes import by_range, changed_ranges, differing_orders, order_digests, range_sums, state_before
from .star import geography_hash
from .warehouse import Warehouse, warehouse

KEYS = ["order_id", "row_id"]
VALUES = {
    "customer_id": "string", "product_id": "string", "geography_hash": "string", "order_date": "date", "ship_date": "date",
    "current_status": "string", "ship_mode": "string", "quantity": "int", "discount_rate": "decimal(8,4)",
    "sales_amount": "decimal(14,4)", "unit_price_amount": "decimal(14,4)", "cost_amount": "decimal(14,4)", "profit_amount": "decimal(14,4)"}
SCHEMA = "order_id string, row_id bigint, " + ", ".join(f"{c} {t}" for c, t in VALUES.items()) + ", etl_run_id string"
UNDATED = "none"


def month_of(date: str) -> Column:
    return F.coalesce(F.date_format(date, "yyyyMM"), F.lit(UNDATED))


def sales_lines(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """The sales lines of the given orders, with the customer and product ids that the clean tables know."""
    headers = wh.clean_orders.join(orders.select("order_id"), "order_id", "left_semi").withColumn("geography_hash", geography_hash())
    customers = wh.clean_customers.select("customer_id", F.lit(True).alias("known_customer"))
    products = wh.clean_products.select("product_id", F.lit(True).alias("known_product"))
    lines = headers.join(customers, "customer_id", "left").join(wh.clean_order_lines.drop("source_updated_at"), "order_id")
    return lines.join(products, "product_id", "left").select(
        *KEYS, F.when(F.col("known_customer"), F.col("customer_id")).alias("customer_id"),
        F.when(F.col("known_product"), F.col("product_id")).alias("product_id"), "geography_hash", "order_date", "ship_date",
        "current_status", "ship_mode", "quantity", F.col("discount").alias("discount_rate"), F.col("sales").alias("sales_amount"),
        F.col("unit_price").alias("unit_price_amount"), F.col("cost").alias("cost_amount"), F.col("profit").alias("profit_amount"))


class SalesTable:
    """Sales lines in one folder per month, the list of these folders, and what the last load had seen."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.months = VersionedTable(spark, f"{self.path}/months")
        self.orders = VersionedTable(spark, f"{self.path}/loaded/orders")
        self.ranges = VersionedTable(spark, f"{self.path}/loaded/ranges")
        self.known = VersionedTable(spark, f"{self.path}/loaded/known")

    def folders(self) -> dict[str, str]:
        listed = self.months.read()
        return {r["month"]: r["folder"] for r in listed.collect()} if listed is not None else {}

    def read(self, months: set[str] | None = None) -> DataFrame:
        """The stored lines, of all months or of some."""
        folders = [f for m, f in sorted(self.folders().items()) if months is None or m in months]
        return self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)

    def merge(self, incoming: DataFrame, orders: DataFrame, run_id: str) -> DataFrame:
        """Bring the lines of some orders up to date; returns (order_id, row_id, action) of these orders' lines.

        Lines that are stored but no longer come in are kept. Months without a new or changed line keep their folders.
        """
        scope = orders.select("order_id")
        with_lines = self.read().select("order_id", month_of("order_date").alias("month")).join(scope, "order_id", "left_semi")
        stored = self.read({r["month"] for r in with_lines.select("month").distinct().collect()}).join(scope, "order_id", "left_semi")
        old = stored.select(*KEYS, F.struct(*VALUES).alias("old"))
        both = old.join(incoming.select(*KEYS, F.struct(*VALUES).alias("new")), KEYS, "full")
        action = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "keep")
                  .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("update"))
        compared = cut_lineage(both.withColumn("action", action))

        written = compared.where("action in ('insert', 'update')")
        moved = written.select(F.explode(F.array(F.when(F.col("old").isNotNull(), month_of("old.order_date")), month_of("new.order_date"))).alias("month"))
        touched = {r["month"] for r in moved.where("month is not null").distinct().collect()}
        if touched:
            fresh = written.select(*KEYS, "new.*", F.lit(run_id).alias("etl_run_id"))
            self._replace(touched, self.read(touched).join(written.select(*KEYS), KEYS, "left_anti").unionByName(fresh))
        return compared.select(*KEYS, "action")

    def _replace(self, months: set[str], lines: DataFrame) -> None:
        """Write the lines of these months to new folders, then list those in place of the old ones."""
        folder = f"{self.path}/lines/{uuid.uuid4().hex}"
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        dated = lines.withColumn("month", month_of("order_date")).repartitionByRange(parts, "month", *KEYS).sortWithinPartitions("month", *KEYS)
        dated.write.partitionBy("month").parquet(folder)
        filled = self.spark.read.schema(SCHEMA + ", month string").parquet(folder).select("month").distinct()
        listed = {m: f for m, f in self.folders().items() if m not in months} | {r["month"]: f"{folder}/month={r['month']}" for r in filled.collect()}
        self.months.write(self.spark.createDataFrame(sorted(listed.items()), "month string, folder string").coalesce(1))


def known_ids(wh: Warehouse) -> DataFrame:
    """(kind, id) of the customers and products that sales lines may name."""
    return wh.clean_customers.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("id")).unionByName(
        wh.clean_products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id")))


def orders_naming(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """The orders of these customers, and those with a line of these products."""
    customers, products = (ids.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id")) for kind in ("customer", "product"))
    return wh.clean_orders.join(customers, "customer_id", "left_semi").select("order_id").unionByName(
        wh.clean_order_lines.join(products, "product_id", "left_semi").select("order_id")).where("order_id is not null").distinct()


def load_changes(wh: Warehouse, table: SalesTable, run_id: str) -> DataFrame:
    """Bring the table up to the state of the warehouse; returns (order_id, row_id, action) of the orders looked at.

    What this load has seen is saved last. A load stopped before that compares the same orders again.
    """
    digests = cut_lineage(by_range(order_digests(wh)))
    sums, ids = range_sums(digests), known_ids(wh)
    before = table.orders.read()
    if before is None:
        orders = digests
    else:
        seen = table.known.read()
        other = seen.join(ids, ["kind", "id"], "left_anti").unionByName(ids.join(seen, ["kind", "id"], "left_anti"))
        orders = differing_orders(before, digests, changed_ranges(table.ranges.read(), sums)).select("order_id")
        orders = cut_lineage(orders.unionByName(orders_naming(wh, other)).distinct())
    actions = table.merge(sales_lines(wh, orders), orders, run_id)
    table.known.write(ids)
    table.ranges.write(sums)
    table.orders.write(digests)
    return actions


def incremental_sales_load(spark: SparkSession, source, cutoff=DEFAULT_CUTOFF, target: str | None = None, as_of=None) -> DataFrame:
    """The sales fact after a load of what had landed before ``cutoff`` and a second one of all rows, with what the second did to each line."""
    wh = warehouse(spark, source, as_of)
    table = SalesTable(spark, target or new_run_dir(spark, "sales-lines"))
    load_changes(state_before(spark, wh, cutoff), table, f"run-before-{str(cutoff)[:10]}")
    actions = load_changes(wh, table, f"run-{wh.as_of}")
    return table.read().drop("etl_run_id").join(actions, KEYS, "left").withColumn("action", F.coalesce("action", F.lit("unchanged")))
