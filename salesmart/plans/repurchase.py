"""How likely customers are to order again soon, learned from what earlier customers did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scalar import with_totals
from .warehouse import as_date, warehouse

PERIODS = 8  # earlier periods to learn from
PRIOR = 5  # customers with the average share that every group is given, so that small groups stay near it


def repurchase_scores(spark: SparkSession, source, as_of="2024-10-01", days: int = 90) -> DataFrame:
    """Per customer with an order before ``as_of``: orders until then, the chance of another within ``days``, and if it came.

    The eight periods of the same length before ``as_of`` show which share of customers ordered in a period, by the
    number of orders they had at its start. Numbers are grouped by their logarithm. Nothing from ``as_of`` on is used
    for the chance. What came is unknown as long as there are no sales from ``as_of`` on.
    """
    start = F.lit(as_date(as_of))
    wh = warehouse(spark, source)
    lines = wh.sales_wide.where("customer_found and full_date is not null")
    # 0: the period to predict, 1 to PERIODS: the ones before it, then all earlier orders; -1: later ones
    period = F.least(F.lit(PERIODS + 1), F.ceil(F.datediff(start, "full_date") / F.lit(days)).cast("int"))
    period = F.when(F.col("full_date") < start, period).when(F.datediff("full_date", start) < days, 0).otherwise(-1)
    orders = lines.groupBy("customer_key", period.alias("period")).agg(F.countDistinct("order_id").alias("n"))
    counts = F.array(*(F.sum(F.when(F.col("period") == p, F.col("n")).otherwise(0)) for p in range(PERIODS + 2)))
    customers = orders.groupBy("customer_key").agg(counts.alias("counts"), F.min("period").alias("latest"))

    before = lambda p: F.aggregate(F.slice("counts", p + 2, PERIODS + 1), F.lit(0).cast("long"), lambda a, n: a + n)
    seen = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), before(p).alias("orders"), (F.get("counts", F.lit(p)) > 0).alias("again")) for p in range(PERIODS + 1))))
    seen = customers.select("customer_key", "latest", seen.alias("s")).select("customer_key", "latest", "s.*").where("orders > 0")
    seen = seen.withColumn("size", F.round(F.log2("orders")).cast("int"))

    groups = seen.where("period > 0").groupBy("size").agg(F.count("*").alias("n"), F.count_if("again").alias("again"))
    average = groups.agg(((F.coalesce(F.sum("again"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("average"))
    known = customers.agg((F.min("latest") <= 0).alias("known"))
    chance = (F.coalesce("g.again", F.lit(0)) + PRIOR * F.col("average")) / (F.coalesce("g.n", F.lit(0)) + PRIOR)
    now = with_totals(with_totals(seen.where("period = 0"), average), known).alias("c").join(F.broadcast(groups).alias("g"), "size", "left")
    ids = wh.dim_customer.where("is_current").select("customer_key", "customer_id")
    return now.join(ids, "customer_key").select(
        "customer_id", F.col("orders").alias("orders_before"), F.when(F.col("known"), F.col("c.again")).alias("ordered_again"), chance.alias("probability"))
