"""Why revenue changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .warehouse import warehouse

EFFECTS = ("price_effect", "volume_effect", "new_products", "lost_products", "other_effect")


def revenue_bridge(spark: SparkSession, source, year: int = 2024, as_of=None) -> DataFrame:
    """Revenue per product category of the year before and of ``year``, and what the difference comes from.

    A product sold in both years changes revenue by its mean price and by its quantity; if a year has no quantity
    above 0, the two cannot be told apart and the change is an other effect. The effects add up to the difference.
    """
    lines = warehouse(spark, source, as_of).sales_wide.where("product_found")
    lines = lines.where(F.col("full_date").between(F.make_date(F.lit(year - 1), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))))
    current = F.year("full_date") == year

    def total(column: str, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0)).cast("double")

    products = lines.groupBy("product_key", "category").agg(
        F.count_if(current).alias("lines"), total("sales_amount", current).alias("revenue"), total("quantity", current).alias("sold"),
        F.count_if(~current).alias("lines_before"), total("sales_amount", ~current).alias("revenue_before"), total("quantity", ~current).alias("sold_before"))
    kind = F.when(F.col("lines_before") == 0, "new_products").when(F.col("lines") == 0, "lost_products")
    kind = kind.when((F.col("sold") > 0) & (F.col("sold_before") > 0), "both").otherwise("other_effect")
    price_before = F.expr("try_divide(revenue_before, sold_before)")
    products = products.withColumn("kind", kind).withColumn("change", F.col("revenue") - F.col("revenue_before"))
    products = products.withColumn("volume", (F.col("sold") - F.col("sold_before")) * price_before)
    amounts = {"price_effect": ("both", F.col("revenue") - F.col("sold") * price_before), "volume_effect": ("both", F.col("volume"))}
    effects = []
    for name in EFFECTS:
        only, amount = amounts.get(name, (name, F.col("change")))
        effects.append(F.sum(F.when(F.col("kind") == only, amount).otherwise(0.0)).alias(name))
    return products.groupBy("category").agg(F.sum("revenue_before").alias("previous_revenue"), *effects, F.sum("revenue").alias("current_revenue"))
