"""Products that are bought together, the basis of cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scalar import with_totals
from .warehouse import warehouse


def product_affinity(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per pair of products that share an order: in how many orders, with support, confidence both ways and lift.

    Orders with a single product count in the shares but are left out of the join that forms the pairs.
    """
    wh = warehouse(spark, source, as_of)
    baskets = wh.table("baskets", lambda: wh.sales_wide.where("product_found").select("order_id", "product_key").distinct())
    several = baskets.groupBy("order_id").count().where("count > 1").select("order_id")
    shared = baskets.join(several, "order_id", "left_semi")
    pairs = shared.withColumnRenamed("product_key", "key_a").join(shared.withColumnRenamed("product_key", "key_b"), "order_id")
    pairs = pairs.where("key_a < key_b").groupBy("key_a", "key_b").agg(F.count("*").alias("pair_orders"))

    products = baskets.groupBy("product_key").agg(F.count("*").alias("orders"))
    products = products.join(wh.dim_product.select("product_key", "product_id"), "product_key")
    for side in ("a", "b"):
        pairs = pairs.join(products.select(F.col("product_key").alias(f"key_{side}"), F.struct("product_id", "orders").alias(side)), f"key_{side}")
    # keys have another order than ids
    pairs = pairs.select("pair_orders", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = with_totals(pairs, baskets.agg(F.count_distinct("order_id").alias("n")))
    both, a, b, n = (F.col(c).cast("double") for c in ("pair_orders", "a.orders", "b.orders", "n"))
    return pairs.select(
        F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"), "pair_orders",
        F.col("a.orders").alias("orders_a"), F.col("b.orders").alias("orders_b"), (both / n).alias("support"),
        (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"), (both * n / (a * b)).alias("lift"))
