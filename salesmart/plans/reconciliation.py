"""What became of every landed order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import clean as C
from .warehouse import warehouse


def load_reconciliation(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per load run, how many landed lines and how much revenue were loaded, replaced by other rows or left out, and why.

    All rows with an id first count as superseded. Those that the clean table keeps are then taken off there
    and counted by what became of their order, so no row has to be matched with its copies.
    """
    wh = warehouse(spark, source, as_of)
    landed = wh.source("order_line_snapshots").select("etl_run_id", F.when(F.col("row_id").isNull(), "no_id").otherwise("superseded").alias("outcome"), F.lit(1).alias("sign"), "sales")
    orders = wh.dedup_orders.select("order_id", F.when(C.ships_before_order(), "rejected_order").otherwise("loaded").alias("fate"))
    kept = C.latest_lines(wh.source("order_line_snapshots")).join(orders, "order_id", "left")
    kept = kept.select("etl_run_id", "sales", F.explode(F.array(
        F.struct(F.lit("superseded").alias("outcome"), F.lit(-1).alias("sign")),
        F.struct(F.coalesce("fate", F.lit("unknown_order")).alias("outcome"), F.lit(1).alias("sign")))).alias("c")).select("etl_run_id", "c.*", "sales")
    groups = landed.unionByName(kept).groupBy("etl_run_id", "outcome")
    counted = groups.agg(F.sum("sign").alias("line_count"), F.coalesce(F.sum(F.col("sign") * F.col("sales")).cast("double"), F.lit(0.0)).alias("sales_amount"))
    return counted.where("line_count > 0")
