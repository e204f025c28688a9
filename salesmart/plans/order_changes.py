"""Which orders changed since the last load.

A digest holds one checksum for each part of an order (header, lines, status history). Digests add up: all orders
whose ids hash into the same range have one sum, so two states are first compared range by range, and orders are
looked at only where the sums differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .changes import DEFAULT_CUTOFF, _ts
from .clean import LINE_COLUMNS, ORDER_COLUMNS
from .warehouse import Warehouse, warehouse

HISTORY_COLUMNS = ["id", "order_id", "status", "status_date", "updated_by"]
PARTS = ("header", "lines", "history")
RANGES = 4096
LANDED = ("order_snapshots", "order_line_snapshots", "status_history", "customer_snapshots", "product_snapshots", "supplier_snapshots")


def state_before(spark: SparkSession, wh: Warehouse, cutoff) -> Warehouse:
    """The warehouse as it was when only the rows loaded before ``cutoff`` had landed."""
    return Warehouse(spark, {t: wh.source(t).where(F.col("etl_loaded_at") < _ts(cutoff)) for t in LANDED}, wh.as_of, wh.materialize)


def row_checksum(columns: list[str]) -> Column:
    """A hash of a row's values and of where it has none, as a number that can be summed without overflow."""
    missing = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))
    return F.xxhash64(*columns, missing).cast("decimal(38,0)")


def order_digests(wh: Warehouse) -> DataFrame:
    """(order_id, id_range, header, lines, history) of each order; a part that it lacks is NULL."""
    parts = ((wh.clean_orders, ORDER_COLUMNS), (wh.clean_order_lines, LINE_COLUMNS), (wh.clean_status_history, HISTORY_COLUMNS))
    rows = None
    for name, (df, columns) in zip(PARTS, parts):
        one = df.where(F.col("order_id").isNotNull()).select("order_id", F.lit(name).alias("part"), row_checksum(columns).alias("sum"))
        rows = one if rows is None else rows.unionByName(one)
    digests = rows.groupBy("order_id").agg(*(F.sum(F.when(F.col("part") == p, F.col("sum"))).alias(p) for p in PARTS))
    return digests.select("order_id", F.pmod(F.xxhash64("order_id"), F.lit(RANGES)).cast("int").alias("id_range"), *PARTS)


def by_range(digests: DataFrame) -> DataFrame:
    """Digests sorted by range, so that a filter on it reads few row groups once they are written."""
    return digests.repartitionByRange("id_range", "order_id").sortWithinPartitions("id_range", "order_id")


def range_sums(digests: DataFrame) -> DataFrame:
    """One row for each range of ids that has orders: how many, and the sum over all their parts."""
    return digests.groupBy("id_range").agg(F.count("*").alias("orders"), F.sum(row_checksum(["order_id", *PARTS])).alias("sum"))


def changed_ranges(previous: DataFrame, current: DataFrame) -> list[int]:
    """The ranges whose sums differ, from two tables of range sums (4096 rows at most)."""
    old = previous.select("id_range", F.struct("orders", "sum").alias("old"))
    both = old.join(current.select("id_range", F.struct("orders", "sum").alias("new")), "id_range", "full")
    return sorted(r["id_range"] for r in both.where(~F.col("old").eqNullSafe(F.col("new"))).collect())


def differing_orders(previous: DataFrame, current: DataFrame, ranges: list[int]) -> DataFrame:
    """(order_id, change, header_changed, lines_changed, history_changed) of the orders in these ranges that differ."""
    old, new = (df.where(F.col("id_range").isin(ranges)).select("order_id", *(F.col(p).alias(f"{state}_{p}") for p in PARTS))
                for df, state in ((previous, "old"), (current, "new")))
    changed = {p: ~F.col(f"old_{p}").eqNullSafe(F.col(f"new_{p}")) for p in PARTS}
    change = (F.when(F.col("old_header").isNull() & F.col("new_header").isNotNull(), "new")
              .when(F.col("old_header").isNotNull() & F.col("new_header").isNull(), "removed").otherwise("changed"))
    rows = old.join(new, "order_id", "full").select("order_id", change.alias("change"), *(c.alias(f"{p}_changed") for p, c in changed.items()))
    return rows.where("header_changed or lines_changed or history_changed")


def changed_orders(spark: SparkSession, source, cutoff=DEFAULT_CUTOFF, as_of=None) -> DataFrame:
    """The orders whose header, lines or status history differ from the state before ``cutoff``, and which part does."""
    wh = warehouse(spark, source, as_of)
    previous, current = (cut_lineage(by_range(order_digests(state))) for state in (state_before(spark, wh, cutoff), wh))
    return differing_orders(previous, current, changed_ranges(range_sums(previous), range_sums(current)))
