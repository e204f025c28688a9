"""Analytic query library over the star schema: KPIs, rankings, performance by dimension, trends, stock.

Every function takes ``(spark, source, **params)`` where ``source`` is a folder of raw tables, a dict of
DataFrames or a :class:`Warehouse`, and returns a lazy DataFrame. Sums are taken on the exact decimals and
only the results are turned into doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import change_pct, ratio_pct, stock_badge
from ..operators.scalar import with_totals
from ..operators.topk import top_k
from .warehouse import Warehouse, warehouse


def _dbl(c: Column) -> Column:
    return c.cast("double")


def revenue() -> Column:
    return F.sum("sales_amount")


def sales_with_dates(wh: Warehouse) -> DataFrame:
    """Sales lines with the calendar attributes of their order date (lines without a date drop out)."""
    return wh.sales_wide.where(F.col("full_date").isNotNull())


# -- headline numbers -----------------------------------------------------------------------------------

def kpis_of(fact: DataFrame) -> DataFrame:
    agg = fact.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("sales_amount").alias("_rev"), F.sum("profit_amount").alias("_profit"),
        F.avg("sales_amount").alias("_avg"))
    return agg.select(
        "total_orders", "total_customers",
        F.coalesce(_dbl(F.col("_rev")), F.lit(0.0)).alias("revenue"),
        F.coalesce(_dbl(F.col("_profit")), F.lit(0.0)).alias("profit"),
        F.coalesce(_dbl(F.col("_avg")), F.lit(0.0)).alias("avg_line_amount"),
        ratio_pct(F.coalesce(F.col("_profit"), F.lit(0)), F.coalesce(F.col("_rev"), F.lit(0))).alias("margin_pct"))


def kpis(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Orders, customers, revenue, profit, average line amount and margin over all sales lines."""
    return kpis_of(warehouse(spark, source, as_of).fact_sales)


def top_products(spark: SparkSession, source, k: int = 10, as_of=None) -> DataFrame:
    """Top (product name, category) groups by revenue, with profit and quantity."""
    wh = warehouse(spark, source, as_of)
    g = (wh.sales_wide.where(F.col("product_found")).groupBy("product_name", "category")
         .agg(_dbl(revenue()).alias("revenue"), _dbl(F.sum("profit_amount")).alias("profit"),
              F.sum("quantity").cast("bigint").alias("quantity")))
    ranked = top_k(g, [F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last(),
                       F.col("category").asc_nulls_last()], k)
    return ranked.select("rank", "product_name", "category", "revenue", "profit", "quantity")


def top_customers(spark: SparkSession, source, k: int = 10, as_of=None) -> DataFrame:
    """Top (customer name, segment) groups by revenue, with distinct orders."""
    wh = warehouse(spark, source, as_of)
    g = (wh.sales_wide.where(F.col("customer_found")).groupBy("customer_name", "segment")
         .agg(_dbl(revenue()).alias("revenue"), F.count_distinct("order_id").alias("orders")))
    ranked = top_k(g, [F.col("revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_last(),
                       F.col("segment").asc_nulls_last()], k)
    return ranked.select("rank", "customer_name", "segment", "revenue", "orders")


def segment_performance(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Customers, orders, revenue and profit per customer segment."""
    wh = warehouse(spark, source, as_of)
    return (wh.sales_wide.where(F.col("customer_found") & F.col("segment").isNotNull()).groupBy("segment")
            .agg(F.count_distinct("customer_key").alias("customers"), F.count_distinct("order_id").alias("orders"),
                 _dbl(revenue()).alias("revenue"), _dbl(F.sum("profit_amount")).alias("profit")))


def region_performance(spark: SparkSession, source, k: int = 10, as_of=None) -> DataFrame:
    """Top regions by revenue, with distinct orders and profit."""
    wh = warehouse(spark, source, as_of)
    agg = (wh.sales_wide.where(F.col("geography_found") & F.col("region").isNotNull()).groupBy("region")
           .agg(_dbl(revenue()).alias("revenue"), F.count_distinct("order_id").alias("orders"),
                _dbl(F.sum("profit_amount")).alias("profit")))
    ranked = top_k(agg, [F.col("revenue").desc_nulls_last(), F.col("region").asc()], k)
    return ranked.select("rank", "region", "revenue", "orders", "profit")


def category_performance(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Orders, revenue, quantity, profit and margin per product category."""
    wh = warehouse(spark, source, as_of)
    agg = (wh.sales_wide.where(F.col("product_found") & F.col("category").isNotNull()).groupBy("category")
           .agg(F.count_distinct("order_id").alias("orders"), F.sum("sales_amount").alias("_rev"),
                F.sum("quantity").cast("bigint").alias("quantity"), F.sum("profit_amount").alias("_profit")))
    return agg.select("category", "orders", _dbl(F.col("_rev")).alias("revenue"), "quantity",
                      _dbl(F.col("_profit")).alias("profit"), ratio_pct(F.col("_profit"), F.col("_rev")).alias("margin_pct"))


def monthly_trend(spark: SparkSession, source, last_n: int | None = None, as_of=None) -> DataFrame:
    """Revenue, orders and profit per calendar month of order date, oldest first."""
    wh = warehouse(spark, source, as_of)
    agg = (sales_with_dates(wh).groupBy("year_number", "month_number", "month_name")
           .agg(_dbl(revenue()).alias("revenue"), F.count_distinct("order_id").alias("orders"),
                _dbl(F.sum("profit_amount")).alias("profit")))
    out = agg.select("year_number", "month_number",
                     F.concat_ws(" ", "month_name", F.col("year_number").cast("string")).alias("month_label"),
                     "revenue", "orders", "profit")
    if last_n is not None:
        out = out.orderBy(F.col("year_number").desc(), F.col("month_number").desc()).limit(int(last_n))
    return out.orderBy("year_number", "month_number")


def latest_order_date(wh: Warehouse) -> dt.date | None:
    """The latest order date of the sales lines (one scalar, from a one-column scan of the fact)."""
    key = sales_with_dates(wh).agg(F.max("order_date_key")).first()[0]
    return None if key is None else dt.date(key // 10000, key // 100 % 100, key % 100)


def _key_of(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def month_over_month(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Latest sales month to date against the whole month before: revenue, orders, customers, mean line.

    The anchor date is read first, so both months become a date-key range on the fact that the Parquet
    scan can use to skip row groups instead of aggregating the whole history.
    """
    wh = warehouse(spark, source, as_of)
    anchor = latest_order_date(wh)
    if anchor is None:
        start = prev_start = anchor_key = start_key = prev_key = None
        lines = sales_with_dates(wh).where(F.lit(False))
    else:
        start = anchor.replace(day=1)
        prev_start = (start - dt.timedelta(days=1)).replace(day=1)
        anchor_key, start_key, prev_key = _key_of(anchor), _key_of(start), _key_of(prev_start)
        lines = sales_with_dates(wh).where((F.col("order_date_key") >= prev_key) & (F.col("order_date_key") <= anchor_key))
    lines = lines.select("order_date_key", "order_id", "customer_key", "sales_amount")
    cur = F.col("order_date_key") >= F.lit(start_key)
    prev = F.col("order_date_key") < F.lit(start_key)

    def measures(flag: Column, p: str):
        return [
            F.sum(F.when(flag, F.col("sales_amount"))).alias(f"_{p}_rev"),
            F.count_distinct(F.when(flag, F.col("order_id"))).alias(f"{p}_orders"),
            F.count_distinct(F.when(flag, F.col("customer_key"))).alias(f"{p}_customers"),
            F.avg(F.when(flag, F.col("sales_amount"))).alias(f"_{p}_avg"),
        ]

    agg = lines.agg(*measures(cur, "cur"), *measures(prev, "prev"))
    z = F.lit(0.0)
    agg = agg.select(
        F.lit(anchor).cast("date").alias("anchor_date"),
        F.coalesce(_dbl(F.col("_cur_rev")), z).alias("cur_revenue"), F.coalesce(_dbl(F.col("_prev_rev")), z).alias("prev_revenue"),
        "cur_orders", "prev_orders", "cur_customers", "prev_customers",
        F.coalesce(_dbl(F.col("_cur_avg")), z).alias("cur_avg_line"), F.coalesce(_dbl(F.col("_prev_avg")), z).alias("prev_avg_line"))
    return agg.select(
        "*",
        change_pct(F.col("cur_revenue"), F.col("prev_revenue")).alias("revenue_change_pct"),
        change_pct(F.col("cur_orders"), F.col("prev_orders")).alias("orders_change_pct"),
        change_pct(F.col("cur_customers"), F.col("prev_customers")).alias("customers_change_pct"),
        change_pct(F.col("cur_avg_line"), F.col("prev_avg_line")).alias("avg_line_change_pct"))


def daily_sales(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Revenue, orders, customers and profit per order date."""
    wh = warehouse(spark, source, as_of)
    return (sales_with_dates(wh).groupBy("full_date")
            .agg(_dbl(revenue()).alias("revenue"), F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_key").alias("customers"), _dbl(F.sum("profit_amount")).alias("profit")))


def ship_mode_performance(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Orders, revenue and mean line amount per ship mode."""
    wh = warehouse(spark, source, as_of)
    return (wh.sales_wide.where(F.col("ship_mode_code").isNotNull()).groupBy("ship_mode_code")
            .agg(F.count_distinct("order_id").alias("orders"), _dbl(revenue()).alias("revenue"),
                 _dbl(F.avg("sales_amount")).alias("avg_line_amount")))


def latest_inventory(wh: Warehouse) -> DataFrame:
    """Rows of the inventory snapshot fact on its latest snapshot day."""
    inv = wh.fact_inventory_snapshot
    last = inv.agg(F.max("snapshot_date_key").alias("snapshot_date_key"))
    return inv.join(last, "snapshot_date_key", "left_semi")


def stock_alerts(spark: SparkSession, source, threshold: int = 10, k: int = 10, as_of=None) -> DataFrame:
    """Products below the stock threshold on the latest snapshot, lowest stock first."""
    wh = warehouse(spark, source, as_of)
    p = wh.dim_product.select("product_key", "product_name", "category")
    rows = (latest_inventory(wh).join(p, "product_key", "inner")
            .where(F.col("quantity_on_hand").isNotNull() & (F.col("quantity_on_hand") < threshold)))
    ranked = top_k(rows, [F.col("quantity_on_hand").asc(), F.col("product_name").asc_nulls_last(),
                          F.col("product_id").asc_nulls_last()], k)
    return ranked.select("rank", "product_id", "product_name", "category", "quantity_on_hand")


def lowest_stock(spark: SparkSession, source, k: int = 20, as_of=None) -> DataFrame:
    """The k lowest stocks on the latest snapshot with supplier name and a stock-level badge."""
    wh = warehouse(spark, source, as_of)
    p = wh.dim_product.select("product_key", "product_name", "category")
    s = wh.dim_supplier.select("supplier_key", "supplier_name")
    rows = (latest_inventory(wh).where(F.col("quantity_on_hand").isNotNull())
            .join(p, "product_key", "left").join(s, "supplier_key", "left"))
    ranked = top_k(rows, [F.col("quantity_on_hand").asc(), F.col("product_name").asc_nulls_last(),
                          F.col("product_id").asc_nulls_last()], k)
    return ranked.select("rank", "product_id", "product_name", "category", "supplier_name", "quantity_on_hand",
                         stock_badge(F.col("quantity_on_hand")).alias("badge"))


def status_summary(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Transitions and distinct orders per status code of the transition fact."""
    wh = warehouse(spark, source, as_of)
    return (wh.fact_status_transition.join(wh.dim_order_status, "status_key", "inner").groupBy("status_code")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")))


MOST_DAYS = 30 * 8**3  # beyond it all sales are read


def recent_orders(spark: SparkSession, source, k: int = 50, as_of=None) -> DataFrame:
    """The k most recent orders from the full star join, with their totals.

    Only the newest days that hold k such orders are read in full: the sales table is sorted by date.
    """
    wh = warehouse(spark, source, as_of)
    lines = wh.sales_wide.where(
        F.col("full_date").isNotNull() & F.col("customer_found") & F.col("geography_found")
        & F.col("status_code").isNotNull() & F.col("ship_mode_code").isNotNull())
    last, days = latest_order_date(wh), 30
    while last is not None and days < MOST_DAYS:
        newest = lines.where(F.col("order_date_key") > _key_of(last - dt.timedelta(days=days)))
        if newest.select("order_id").distinct().limit(k).count() == k:
            lines = newest
            break
        days *= 8
    g = lines.groupBy("order_id", F.col("full_date").alias("order_date"), "customer_name", "region", "status_code",
                      "ship_mode_code").agg(_dbl(F.sum("sales_amount")).alias("total"))
    ranked = top_k(g, [F.col("order_date").desc(), F.col("order_id").desc()], k)
    return ranked.select("rank", "order_id", "order_date", "customer_name", "region", "status_code",
                         "ship_mode_code", "total")


def region_last_30_days(spark: SparkSession, source, days: int = 30, k: int = 10, as_of=None) -> DataFrame:
    """Orders and revenue per region over the last ``days`` days of sales, busiest first."""
    wh = warehouse(spark, source, as_of)
    last = latest_order_date(wh)
    lines = sales_with_dates(wh).select("order_date_key", "order_id", "sales_amount", "region")
    if last is None:
        recent = lines.where(F.lit(False))
    else:
        recent = lines.where(F.col("order_date_key") >= _key_of(last - dt.timedelta(days=int(days))))
    agg = (recent.groupBy("region")
           .agg(F.count_distinct("order_id").alias("orders"), _dbl(revenue()).alias("revenue")))
    ranked = top_k(agg, [F.col("orders").desc(), F.col("region").asc_nulls_last()], k)
    return ranked.select("rank", "region", "orders", "revenue")


def period_summary_of(daily: DataFrame, days: int | str | None = 30) -> DataFrame:
    if days is not None and str(days) != "all":
        last = daily.agg(F.max("full_date").alias("_last"))
        daily = with_totals(daily, last).where(F.col("full_date") >= F.date_sub("_last", int(days)))
    agg = daily.agg(F.count(F.lit(1)).alias("active_days"), F.sum("revenue").alias("_rev"),
                    F.sum("orders").alias("_orders"), F.sum("profit").alias("_profit"))
    rev = F.coalesce(F.col("_rev"), F.lit(0.0))
    return agg.select(
        "active_days", rev.alias("revenue"), F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.when(F.col("active_days") > 0, rev / F.col("active_days")).otherwise(F.lit(0.0)).alias("revenue_per_day"),
        ratio_pct(F.coalesce(F.col("_profit"), F.lit(0.0)), rev).alias("margin_pct"))


def period_summary(spark: SparkSession, source, days: int | str | None = 30, as_of=None) -> DataFrame:
    """Revenue, orders, revenue per active day and margin over the last ``days`` days (or ``'all'``)."""
    return period_summary_of(daily_sales(spark, source, as_of), days)


def approx_distinct_counts(spark: SparkSession, source, rsd: float = 0.005, as_of=None) -> DataFrame:
    """Per month: exact line count and HyperLogLog++ estimates of distinct customers and orders.

    ``rsd`` 0.005 gives 2^16 registers per month (about 48 KB of aggregation buffer): small months are
    then almost always counted exactly and large ones within a fraction of a per cent.
    """
    wh = warehouse(spark, source, as_of)
    return (sales_with_dates(wh).groupBy("year_number", "month_number")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"),
                 F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders")))


def approx_line_amount_quantiles(spark: SparkSession, source, accuracy: int = 10000, as_of=None) -> DataFrame:
    """Per category: line count and approximate 50th, 90th and 99th percentile line amounts (values that occur)."""
    wh = warehouse(spark, source, as_of)
    lines = wh.sales_wide.where(F.col("sales_amount").isNotNull())
    q = F.percentile_approx(F.col("sales_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return agg.select("category", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def quick_mode_sample(spark: SparkSession, source, pct: float = 10, seed: int = 42, as_of=None) -> DataFrame:
    """A repeatable sample of about ``pct`` % of orders, whole orders only, chosen by a hash of order id and seed."""
    wh = warehouse(spark, source, as_of)
    bucket = F.pmod(F.xxhash64("order_id", F.lit(int(seed))), F.lit(1_000_000))
    return (wh.fact_sales.where(bucket < F.lit(int(round(float(pct) * 10_000))))
            .select("order_id", "row_id", "sales_amount"))


def integrity_checks(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Post-load checks on the sales fact: NULL customer/product keys, bad discounts, negative amounts."""
    wh = warehouse(spark, source, as_of)
    f = wh.fact_sales
    agg = f.agg(
        F.count_if(F.col("customer_key").isNull()).alias("null_customer_keys"),
        F.count_if(F.col("product_key").isNull()).alias("null_product_keys"),
        F.count_if((F.col("discount_rate") < 0) | (F.col("discount_rate") > 1)).alias("invalid_discounts"),
        F.count_if((F.col("sales_amount") < 0) | (F.col("cost_amount") < 0)).alias("negative_amounts"))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations"))
        for n in ["null_customer_keys", "null_product_keys", "invalid_discounts", "negative_amounts"]])).alias("r")
    ).select("r.*")


def warehouse_volumes(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Row counts of the loaded warehouse tables (post-load volume check)."""
    wh = warehouse(spark, source, as_of)
    tables = [("dim_date", wh.dim_date), ("dim_customer", wh.dim_customer), ("dim_product", wh.dim_product),
              ("dim_supplier", wh.dim_supplier), ("dim_geography", wh.dim_geography),
              ("fact_sales_order_line", wh.fact_sales), ("fact_status_transition", wh.fact_status_transition),
              ("fact_inventory_snapshot", wh.fact_inventory_snapshot)]
    out = None
    for name, df in tables:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out
