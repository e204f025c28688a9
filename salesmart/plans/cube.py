"""The sales cube: every subtotal by time, region, segment and category in one table."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .warehouse import Warehouse, warehouse

DIMENSIONS = ("year", "quarter", "region", "segment", "category")
# time is kept as year and quarter, as year, or not at all; the others are kept or not
LEVELS = [
    time + tuple(c for c, kept in zip(DIMENSIONS[2:], others) if kept)
    for time in (DIMENSIONS[:2], DIMENSIONS[:1], ())
    for others in product((True, False), repeat=3)
]
SUMS = {"quantity": "bigint", "revenue": "double", "profit": "double"}
CELLS_A_TASK = 100_000  # each becomes one row a level


def order_categories(wh: Warehouse) -> DataFrame:
    """One row per order and category with the cube's dimensions; ``first`` is 1 on one row of each order, else 0."""
    lines = wh.sales_wide.select(
        "order_id", "customer_key", F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        "segment", "category", "quantity", "sales_amount", "profit_amount")
    sums = lines.groupBy("order_id", "customer_key", "year", "quarter", "segment", "category").agg(
        F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("revenue"), F.sum("profit_amount").alias("profit"))
    number = F.row_number().over(Window.partitionBy("order_id").orderBy("category"))  # one row a category
    regions = wh.clean_orders.select("order_id", "region")
    return sums.join(regions, "order_id").withColumn("first", (number == 1).cast("int"))


def customer_sums(wh: Warehouse) -> DataFrame:
    """One row per customer and cell of the finest level; orders are counted once a category and once in all."""
    return order_categories(wh).groupBy("customer_key", *DIMENSIONS).agg(
        F.count("order_id").alias("in_category"), F.sum("first").alias("in_all"), *(F.sum(c).alias(c) for c in SUMS))


def build_cube(wh: Warehouse) -> DataFrame:
    """All levels in one pass over the customers' cells.

    Each cell becomes one row a level. All rows of a customer are in one partition by then, so these many rows are
    summed where they arise, and the number of partitions grows with the cells, so that a task holds about as many.
    """
    cells = cut_lineage(customer_sums(wh))
    parts = max(int(wh.spark.conf.get("spark.sql.shuffle.partitions", "200")), -(-cells.count() // CELLS_A_TASK))
    level = F.explode(F.array(*(F.lit(",".join(kept)) for kept in LEVELS)))
    kept = {c: F.col("level").isin([",".join(cols) for cols in LEVELS if c in cols]) for c in DIMENSIONS}
    rows = cells.repartition(parts, "customer_key").withColumn("level", level).select(
        "level", "customer_key", *(F.when(kept[c], F.col(c)).alias(c) for c in DIMENSIONS),
        F.when(kept["category"], F.col("in_category")).otherwise(F.col("in_all")).alias("orders"), *SUMS)
    customers = rows.groupBy("level", *DIMENSIONS, "customer_key").agg(*(F.sum(c).alias(c) for c in ("orders", *SUMS)))
    return customers.groupBy("level", *DIMENSIONS).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.count("customer_key").alias("customers"),
        *(F.coalesce(F.sum(c).cast(kind), F.lit(0).cast(kind)).alias(c) for c, kind in SUMS.items()))


def sales_cube(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Orders, customers, quantity, revenue and profit of every level; ``level`` names the columns it keeps.

    The cube is written once for each warehouse build, so dashboards read a level by its name.
    """
    wh = warehouse(spark, source, as_of)
    return wh.table("sales_cube", lambda: build_cube(wh))
