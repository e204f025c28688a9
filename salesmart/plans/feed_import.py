"""Import of all feeds in one run: records that break a constraint are kept apart, the rest becomes visible together."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versioned import VersionedTable, upsert_frame
from ..session import cut_lineage, new_run_dir
from ..sources import feeds
from . import clean as C
from . import imports
from .warehouse import warehouse

KEYS = {"suppliers": "supplier_id", "products": "product_id", "orders": "order_id", "order_lines": "row_id"}
QUARANTINE = "quarantine"  # (table_name, record_id, failed, record) of what the last run rejected; the record as JSON


def checked(records: DataFrame, **rules: Column) -> DataFrame:
    """``records`` with the columns whose rule is false in ``failed``, and ``accepted`` if there are none; NULL passes."""
    failed = F.array_compact(F.array(*(F.when(~rules[c], F.lit(c)) for c in sorted(rules))))
    return records.withColumn("failed", failed).withColumn("accepted", F.size("failed") == 0)


def with_known(records: DataFrame, column: str, others: DataFrame) -> DataFrame:
    """``records`` with ``<column>_known``: false where the id is given but not among the ids of ``others``."""
    ids = others.select(column, F.lit(True).alias("__found"))
    joined = records.join(ids, column, "left")
    return joined.withColumn(f"{column}_known", F.col(column).isNull() | F.col("__found").isNotNull()).drop("__found")


def not_negative(*columns: str) -> dict[str, Column]:
    return {c: F.col(c) >= 0 for c in columns}


def published(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the last complete import under ``target``, by name; none before the first."""
    places = VersionedTable(spark, f"{target}/published").read()
    return {} if places is None else {name: spark.read.parquet(path) for name, path in places.collect()}  # one row a table


def import_feeds(spark: SparkSession, source, target: str, as_of=None) -> DataFrame:
    """Check all feed records, add the accepted ones to the tables under ``target`` and return every decision.

    A run writes to a folder of its own: the merged tables, the rejected records, and the decisions on all records.
    Its last step publishes the folder's tables at once, so a stopped run leaves the earlier tables as they were.
    """
    wh = warehouse(spark, source, as_of)
    run = f"{target}/runs/{uuid.uuid4().hex}"

    def stored(records: DataFrame, folder: str) -> DataFrame:
        records.write.parquet(f"{run}/{folder}")
        return spark.read.schema(records.schema).parquet(f"{run}/{folder}")

    def decide(name: str, records: DataFrame, **rules: Column) -> DataFrame:
        decisions[name] = stored(checked(records, **rules), f"checked/{name}")
        return decisions[name].where("accepted")

    decisions: dict[str, DataFrame] = {}
    suppliers = decide(
        "suppliers", imports.import_supplier_feed(spark, wh), supplier_name=F.col("supplier_name").isNotNull(),
        rating=F.col("rating").between(0, 5), **not_negative("lead_time_days"))
    products = decide(
        "products", with_known(imports.overlay_stock_feed(spark, wh), "supplier_id", suppliers),
        product_name=F.col("product_name").isNotNull(), supplier_id=F.col("supplier_id_known"),
        **not_negative("unit_cost", "unit_price", "stock_quantity", "reorder_level", "reorder_quantity"))
    orders = decide(
        "orders", with_known(imports.import_transaction_orders(spark, wh), "customer_id", wh.clean_customers),
        ship_date=F.col("ship_date") >= F.col("order_date"), customer_id=F.col("customer_id_known"))
    lines = with_known(with_known(imports.import_transaction_lines(spark, wh), "order_id", orders), "product_id", products)
    decide(
        "order_lines", lines, order_id=F.col("order_id").isNotNull() & F.col("order_id_known"), product_id=F.col("product_id_known"),
        quantity=F.col("quantity") > 0, discount=F.col("discount").between(0, 1), **not_negative("sales", "unit_price", "cost"))

    before = published(spark, target)
    for name, key in KEYS.items():
        helpers = [c for c in decisions[name].columns if c.endswith("_known")]
        accepted = decisions[name].where("accepted").drop("accepted", "failed", *helpers)
        stored(upsert_frame(before[name], accepted, [key]) if name in before else accepted, name)
    stored(reduce(DataFrame.unionByName, (
        records.where("not accepted").select(
            F.lit(name).alias("table_name"), F.col(KEYS[name]).cast("string").alias("record_id"), "failed",
            F.to_json(F.struct(*(c for c in records.columns if c not in ("accepted", "failed"))), {"ignoreNullFields": "false"}).alias("record"))
        for name, records in decisions.items())), QUARANTINE)
    places = [(name, f"{run}/{name}") for name in (*KEYS, QUARANTINE)]
    VersionedTable(spark, f"{target}/published").write(spark.createDataFrame(places, "table_name string, path string"))
    return reduce(DataFrame.unionByName, (
        decisions[name].select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("record_id"), "accepted", "failed")
        for name, key in KEYS.items()))


def feed_import_run(spark: SparkSession, source, target: str | None = None, as_of=None) -> DataFrame:
    """Whether each record of the feeds was accepted, and which of its columns break a constraint.

    Without a ``target`` the tables are written to a new folder in the shared work folder.
    """
    return import_feeds(spark, source, target or new_run_dir(spark, "feed-import"), as_of)


def patched(table: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """``table`` with the incoming rows by ``key``: their columns replace the old values, NULLs too, and columns that they lack stay."""
    old, new = table.withColumn("__old", F.lit(True)).alias("old"), incoming.withColumn("__new", F.lit(True)).alias("new")
    columns = [*table.columns, *(c for c in incoming.columns if c not in table.columns)]

    def value(c: str) -> Column:
        if c not in incoming.columns:
            return F.col(f"old.{c}")
        return F.when(F.col("__new"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}") if c in table.columns else F.lit(None))

    return old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full").select(*(value(c).alias(c) for c in columns))


def import_into(target: str, name: str, key: str, erp_table: DataFrame, records: DataFrame) -> DataFrame:
    """Add the accepted records to a table under ``target``, which starts as ``erp_table``, and keep the rejected ones beside it."""
    spark = records.sparkSession
    records = cut_lineage(records)
    table = VersionedTable(spark, f"{target}/{name}")
    before = table.read()
    VersionedTable(spark, f"{target}/{QUARANTINE}/{name}").write(records.where("not accepted"))
    table.write(patched(erp_table if before is None else before, records.where("accepted").drop("accepted"), key))
    return records


def import_customer_feed(spark: SparkSession, source, target: str | None = None, as_of=None) -> DataFrame:
    """Typed customers of the feed, the last line of each winning; those without a name are not accepted into the customer table."""
    wh = warehouse(spark, source, as_of)
    records = feeds.parse_customers(wh.source("customer_feed")).withColumn("accepted", F.col("customer_name").isNotNull())
    return import_into(target or new_run_dir(spark, "customer-import"), "customers", "customer_id", C.latest_customers(wh.source("customer_snapshots")), records)


def import_product_feed(spark: SparkSession, source, target: str | None = None, as_of=None) -> DataFrame:
    """Typed products of the feed, the last line of each winning; nameless ones and those with negative cost, price or stock are not accepted."""
    wh = warehouse(spark, source, as_of)
    rules = {"product_name": F.col("product_name").isNotNull()} | not_negative("unit_cost", "unit_price", "stock_quantity")
    records = checked(feeds.parse_products(wh.source("product_feed")), **rules).drop("failed")
    return import_into(target or new_run_dir(spark, "product-import"), "products", "product_id", wh.latest_products, records)


def import_status_feed(spark: SparkSession, source, target: str | None = None, as_of=None) -> DataFrame:
    """The steps that the status feed adds to the history of imported orders, and which of them is each order's current one.

    Lines without an order id, status or date and those of unknown orders are kept apart. Under ``target`` the steps
    are added to the status history, and the current ones to the orders.
    """
    wh = warehouse(spark, source, as_of)
    target = target or new_run_dir(spark, "status-import")
    orders = imports.import_transaction_orders(spark, wh)
    lines = with_known(feeds.parse_order_status(wh.source("order_status_feed")), "order_id", orders)
    given = F.col("order_id").isNotNull() & F.col("status").isNotNull() & F.col("status_date").isNotNull()
    lines = cut_lineage(lines.withColumn("accepted", given & F.col("order_id_known")).drop("order_id_known"))
    VersionedTable(spark, f"{target}/{QUARANTINE}/status_lines").write(lines.where("not accepted"))
    steps = cut_lineage(feeds.status_steps(lines.where("accepted")))
    VersionedTable(spark, f"{target}/status_history").upsert(steps.drop("is_current"), ["order_id", "status", "status_date"])
    current = steps.where("is_current").select("order_id", F.col("status").alias("current_status"))
    table = VersionedTable(spark, f"{target}/orders")
    before = table.read()
    table.write(patched(orders if before is None else before, current, "order_id"))
    return steps
