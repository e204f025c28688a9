"""Exploratory analysis of sales: base tables, descriptive statistics and the data behind the charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import exact_quantiles
from ..operators.scalar import with_totals
from ..operators.topk import top_k
from ..plans.warehouse import warehouse


def _dbl(c: Column) -> Column:
    return c.cast("double")


def eda_orders_base(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Each sales line with its date, customer and geography attributes (lines missing one drop out)."""
    wh = warehouse(spark, source, as_of)
    d = wh.dim_date.select(F.col("date_key").alias("order_date_key"), "full_date", "month_name", "year_number", "is_weekend")
    c = wh.dim_customer.where(F.col("is_current")).select("customer_key", "customer_name")
    g = wh.dim_geography.select("geography_key", "country", "region", "city")
    return (wh.fact_sales.join(d, "order_date_key").join(c, "customer_key").join(g, "geography_key")
            .select("row_id", "order_id", "sales_amount", "order_date_key", "customer_key", "geography_key",
                    "full_date", "month_name", "year_number", "is_weekend", "customer_name", "country", "region", "city"))


def eda_products(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Quantity, sales, mean price, distinct customers and lines per (product name, category, sub-category)."""
    wh = warehouse(spark, source, as_of)
    p = wh.dim_product.where(F.col("is_current")).select("product_key", "product_name", "category", "sub_category")
    return (wh.fact_sales.join(p, "product_key").groupBy("product_name", "category", "sub_category")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"), _dbl(F.sum("sales_amount")).alias("total_sales"),
                 _dbl(F.avg("unit_price_amount")).alias("avg_price"),
                 F.count_distinct("customer_key").alias("unique_customers"),
                 F.count(F.lit(1)).alias("transactions_count")))


def eda_daily(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Orders, sales, customers and mean line amount per order date with calendar attributes.

    ``day_of_week`` holds the day of the month, as in the original temporal-patterns table.
    """
    wh = warehouse(spark, source, as_of)
    d = wh.dim_date.select(F.col("date_key").alias("order_date_key"), "full_date", "year_number", "month_name",
                           F.col("day_of_month").alias("day_of_week"), "is_weekend")
    return (wh.fact_sales.join(d, "order_date_key")
            .groupBy("full_date", "year_number", "month_name", "day_of_week", "is_weekend")
            .agg(F.count_distinct("order_id").alias("daily_orders"), _dbl(F.sum("sales_amount")).alias("daily_sales"),
                 F.count_distinct("customer_key").alias("daily_customers"),
                 _dbl(F.avg("sales_amount")).alias("avg_order_value"))
            .select("full_date", "year_number", "month_name", "day_of_week", "is_weekend", "daily_orders",
                    "daily_sales", "daily_customers", "avg_order_value"))


def eda_order_summary(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Count, total, mean and median line amount, distinct customers and regions, weekend/weekday lines."""
    base = eda_orders_base(spark, source, as_of)
    agg = base.agg(
        F.count(F.lit(1)).alias("total_records"), _dbl(F.sum("sales_amount")).alias("total_sales"),
        _dbl(F.avg("sales_amount")).alias("avg_order_value"),
        F.count_distinct("customer_name").alias("unique_customers"), F.count_distinct("region").alias("unique_regions"),
        F.count_if(F.col("is_weekend")).alias("weekend_orders"), F.count_if(~F.col("is_weekend")).alias("weekday_orders"))
    med = exact_quantiles(base, "sales_amount", [0.5], names=["median_order_value"]).select("median_order_value")
    j = with_totals(agg, med, "left")
    return j.select("total_records", "total_sales", "avg_order_value", "median_order_value", "unique_customers",
                    "unique_regions", "weekend_orders", "weekday_orders")


def eda_product_summary(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Products, categories, quantity sold, mean of mean prices and the top category by sales."""
    prods = eda_products(spark, source, as_of)
    agg = prods.agg(F.count(F.lit(1)).alias("unique_products"), F.count_distinct("category").alias("unique_categories"),
                    F.sum("total_quantity").cast("bigint").alias("total_quantity_sold"),
                    F.avg("avg_price").alias("avg_product_price"))
    cats = prods.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("total_sales").alias("_s"))
    top = top_k(cats, [F.col("_s").desc(), F.col("category").asc()], 1).select(F.col("category").alias("top_category"))
    return with_totals(agg, top, "left").select("unique_products", "unique_categories", "total_quantity_sold",
                                          "avg_product_price", "top_category")


def eda_temporal_summary(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Date range, days, mean daily orders and sales, best day and weekend-to-weekday mean sales ratio."""
    daily = eda_daily(spark, source, as_of)
    wk = F.avg(F.when(F.col("is_weekend"), F.col("daily_sales")))
    wd = F.avg(F.when(~F.col("is_weekend"), F.col("daily_sales")))
    best = F.max(F.struct(F.col("daily_sales"), (-F.unix_date("full_date")).alias("_d")))
    agg = daily.agg(F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"),
                    F.count(F.lit(1)).alias("total_days"), _dbl(F.avg("daily_orders")).alias("avg_daily_orders"),
                    F.avg("daily_sales").alias("avg_daily_sales"), best.alias("_best"), wk.alias("_wk"), wd.alias("_wd"))
    return agg.select("first_date", "last_date", "total_days", "avg_daily_orders", "avg_daily_sales",
                      F.date_from_unix_date(-F.col("_best._d")).alias("best_day"),
                      F.when(F.col("_wd") != 0, F.col("_wk") / F.col("_wd")).alias("weekend_vs_weekday_ratio"))


CORR_VARS = ["total_spent", "avg_order", "order_count", "weekend_ratio"]


def customer_spending(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per customer name: total spent, mean line (both rounded to 2), line count and weekend share."""
    base = eda_orders_base(spark, source, as_of).where(F.col("customer_name").isNotNull())
    return base.groupBy("customer_name").agg(
        _dbl(F.round(F.sum("sales_amount"), 2)).alias("total_spent"),
        _dbl(F.round(F.avg("sales_amount"), 2)).alias("avg_order"),
        F.count("sales_amount").cast("double").alias("order_count"),
        (F.count_if(F.col("is_weekend")) / F.count(F.lit(1))).alias("weekend_ratio"))


def eda_customer_correlation(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Pearson correlation matrix (16 ordered pairs) of the per-customer spending statistics."""
    per = customer_spending(spark, source, as_of)
    aggs = [F.stddev_pop(v).alias(f"_sd_{v}") for v in CORR_VARS]
    aggs += [F.corr(a, b).alias(f"_c_{a}_{b}") for i, a in enumerate(CORR_VARS) for b in CORR_VARS[i + 1:]]
    agg = per.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    rows = []
    for a in CORR_VARS:
        for b in CORR_VARS:
            ok = (F.col("_n") >= 2) & (F.col(f"_sd_{a}") > 0) & (F.col(f"_sd_{b}") > 0)
            if a == b:
                val = F.lit(1.0)
            else:
                x, y = (a, b) if CORR_VARS.index(a) < CORR_VARS.index(b) else (b, a)
                val = F.col(f"_c_{x}_{y}")
            rows.append(F.struct(F.lit(a).alias("row_var"), F.lit(b).alias("col_var"), F.when(ok, val).alias("correlation")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def eda_calendar_averages(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Mean daily sales by month name and by day of month (every month present is kept)."""
    daily = eda_daily(spark, source, as_of)
    by_month = daily.groupBy(F.col("month_name").alias("value")).agg(F.avg("daily_sales").alias("avg_daily_sales"))
    by_day = daily.groupBy(F.col("day_of_week").cast("string").alias("value")).agg(F.avg("daily_sales").alias("avg_daily_sales"))
    return (by_month.select(F.lit("month").alias("dimension"), "value", "avg_daily_sales")
            .unionByName(by_day.select(F.lit("day_of_month").alias("dimension"), "value", "avg_daily_sales")))


def sales_histogram(spark: SparkSession, source, bins: int = 50, as_of=None) -> DataFrame:
    """Equal-width histogram of line amounts, empty bins included; bin edges found exactly on the decimals."""
    base = eda_orders_base(spark, source, as_of).where(F.col("sales_amount").isNotNull())
    v = F.col("sales_amount")
    rng = base.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    x = with_totals(base.select("sales_amount"), rng)
    # Amounts carry 4 decimals, so (v - lo) * bins / (hi - lo) is compared on exact integers.
    x = x.select((F.col("_hi") - F.col("_lo")).alias("_span"), (v - F.col("_lo")).alias("_off"))
    exact_bin = F.expr(f"cast(_off * 10000 as bigint) * {int(bins)} div cast(_span * 10000 as bigint)") + 1
    b = F.when(F.col("_span") == 0, F.lit(1)).otherwise(F.least(exact_bin, F.lit(int(bins))))
    counts = x.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, int(bins) + 1).select(F.col("id").cast("int").alias("bin"))
    grid = with_totals(grid, rng)
    lo, hi = F.col("_lo").cast("double"), F.col("_hi").cast("double")
    width = (hi - lo) / int(bins)
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def sales_boxplot(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Five-number summaries of line amounts and of weekday and weekend daily sales."""
    base = eda_orders_base(spark, source, as_of)
    daily = eda_daily(spark, source, as_of)
    long = (base.select(F.lit("line_amount").alias("series"), F.col("sales_amount").cast("double").alias("v"))
            .unionByName(daily.select(F.when(F.col("is_weekend"), "weekend_daily_sales").otherwise("weekday_daily_sales").alias("series"),
                                      F.col("daily_sales").alias("v"))))
    q = exact_quantiles(long, "v", [0.0, 0.25, 0.5, 0.75, 1.0], by=["series"],
                        names=["minimum", "q1", "median", "q3", "maximum"])
    return q.select("series", F.col("n").cast("bigint").alias("n_values"), "minimum", "q1", "median", "q3", "maximum")
