"""Star schema: dimensions with stable hash surrogate keys and change hashes, and the three facts.

Surrogate keys are 60-bit values from the MD5 of the natural key, so every run and every executor
computes the same key without a global sequence. Joins are plain equi-joins; Spark's adaptive execution
broadcasts a dimension only when its measured size is under the broadcast threshold and splits skewed
partitions (one product holds a tenth of all lines) at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import date_key, is_weekend, md5_joined, month_abbrev, stable_key

NTZ = "timestamp_ntz"


def _validity(as_of: dt.date):
    return [
        F.lit(dt.datetime.combine(as_of, dt.time())).cast(NTZ).alias("valid_from"),
        F.lit(None).cast(NTZ).alias("valid_to"),
        F.lit(True).alias("is_current"),
    ]


CUSTOMER_ATTRS = ["customer_name", "segment", "city", "state", "region", "email"]


def customer_hash() -> F.Column:
    return md5_joined(*CUSTOMER_ATTRS)


def dim_customer(clean_customers: DataFrame, as_of: dt.date) -> DataFrame:
    return clean_customers.select(
        stable_key("customer_id").alias("customer_key"), "customer_id", *CUSTOMER_ATTRS, *_validity(as_of),
        customer_hash().alias("customer_hash"))


def supplier_hash() -> F.Column:
    active = F.when(F.col("active"), "t").when(~F.col("active"), "f")
    return md5_joined("supplier_name", "country", "contact_email", F.col("rating").cast("string"),
                      F.col("lead_time_days").cast("string"), active)


def dim_supplier(clean_suppliers: DataFrame, as_of: dt.date) -> DataFrame:
    return clean_suppliers.select(
        stable_key("supplier_id").alias("supplier_key"), "supplier_id", "supplier_name", "country",
        "contact_email", "rating", "lead_time_days", "active", *_validity(as_of),
        supplier_hash().alias("supplier_hash"))


def product_hash() -> F.Column:
    return md5_joined("product_name", "category", "sub_category", F.col("unit_cost").cast("string"),
                      F.col("unit_price").cast("string"), "supplier_id")


def dim_product(clean_products: DataFrame, as_of: dt.date) -> DataFrame:
    return clean_products.select(
        stable_key("product_id").alias("product_key"), "product_id", "product_name", "category",
        "sub_category", "unit_cost", "unit_price", "supplier_id", *_validity(as_of),
        product_hash().alias("product_hash"))


def dim_order_status(clean_orders: DataFrame, clean_history: DataFrame) -> DataFrame:
    codes = (clean_orders.select(F.col("current_status").alias("status_code"))
             .unionByName(clean_history.select(F.col("status").alias("status_code")))
             .where(F.col("status_code").isNotNull()).distinct())
    return codes.select(stable_key("status_code").alias("status_key"), "status_code")


def dim_ship_mode(clean_orders: DataFrame) -> DataFrame:
    codes = clean_orders.select(F.col("ship_mode").alias("ship_mode_code")).where(F.col("ship_mode_code").isNotNull()).distinct()
    return codes.select(stable_key("ship_mode_code").alias("ship_mode_key"), "ship_mode_code")


def calendar(dates: DataFrame) -> DataFrame:
    """Calendar attributes of a one-column ``full_date`` DataFrame."""
    d = F.col("full_date")
    return dates.select(
        date_key(d).alias("date_key"), d.alias("full_date"), F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month_number"), month_abbrev(d).alias("month_name"),
        F.quarter(d).alias("quarter_number"), F.year(d).alias("year_number"), is_weekend(d).alias("is_weekend"))


def dim_date(clean_orders: DataFrame, clean_history: DataFrame, as_of: dt.date) -> DataFrame:
    spark = clean_orders.sparkSession
    dates = (clean_orders.select(F.col("order_date").alias("full_date"))
             .unionByName(clean_orders.select(F.col("ship_date").alias("full_date")))
             .unionByName(clean_history.select(F.to_date("status_date").alias("full_date")))
             .unionByName(spark.range(1).select(F.lit(as_of).alias("full_date")))
             .where(F.col("full_date").isNotNull()).distinct())
    return calendar(dates)


GEO_COLUMNS = ["country", "region", "state", "city", "postal_code"]


def geography_hash() -> F.Column:
    return md5_joined(*GEO_COLUMNS)


def dim_geography(clean_orders: DataFrame) -> DataFrame:
    """One row per location hash; tuples that differ only in where a NULL sits share a hash, the least is kept."""
    tuples = clean_orders.select(*GEO_COLUMNS).distinct().withColumn("geography_hash", geography_hash())
    best = tuples.groupBy("geography_hash").agg(F.min(F.struct(*GEO_COLUMNS)).alias("_t"))
    return best.select(stable_key("geography_hash").alias("geography_key"),
                       *[F.col(f"_t.{c}").alias(c) for c in GEO_COLUMNS], "geography_hash")


def order_keys(clean_orders: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Per kept order: its date keys and the keys of its customer, location, status and ship mode.

    Location, status and ship mode dimensions are built from these same orders, so their keys follow
    from the codes directly; the customer must be looked up because orders may name unknown customers, and
    brings its name and segment along.
    """
    cust = dim_cust.where(F.col("is_current")).select("customer_id", "customer_key", "customer_name", "segment")
    o = clean_orders.join(cust, "customer_id", "left")
    return o.select(
        "order_id", "customer_id", "order_date", "ship_date",
        date_key("order_date").alias("order_date_key"), date_key("ship_date").alias("ship_date_key"),
        "customer_key",
        stable_key(geography_hash()).alias("geography_key"),
        F.when(F.col("current_status").isNotNull(), stable_key("current_status")).alias("status_key"),
        F.when(F.col("ship_mode").isNotNull(), stable_key("ship_mode")).alias("ship_mode_key"), "customer_name", "segment")


def product_keys(dim_prod: DataFrame, dim_supp: DataFrame) -> DataFrame:
    supp = dim_supp.where(F.col("is_current")).select("supplier_id", "supplier_key")
    return (dim_prod.where(F.col("is_current")).select("product_id", "product_key", "product_name", "category", "supplier_id")
            .join(supp, "supplier_id", "left").drop("supplier_id"))


FACT_SALES_COLUMNS = [
    "order_id", "row_id", "order_date_key", "ship_date_key", "customer_key", "product_key", "supplier_key",
    "geography_key", "status_key", "ship_mode_key", "quantity", "discount_rate", "sales_amount",
    "unit_price_amount", "cost_amount", "profit_amount"]


def fact_status_transition(clean_history: DataFrame, keyed_orders: DataFrame) -> DataFrame:
    """One row per distinct (order, status, status time), NULL equal to NULL, with status and customer keys."""
    steps = (clean_history.where(F.col("order_id").isNotNull())
             .groupBy("order_id", "status", "status_date").agg(F.max("updated_by").alias("updated_by")))
    cust = keyed_orders.select("order_id", "customer_key")
    return steps.join(cust, "order_id", "left").select(
        "order_id", "status", "status_date",
        F.when(F.col("status").isNotNull(), stable_key("status")).alias("status_key"),
        date_key(F.to_date("status_date")).alias("status_date_key"),
        "customer_key", F.lit(1).alias("transition_count"), "updated_by")


def fact_inventory_snapshot(clean_products: DataFrame, dim_supp: DataFrame, as_of: dt.date) -> DataFrame:
    """Stock on hand and stock value per product for the run day."""
    supp = dim_supp.where(F.col("is_current")).select("supplier_id", "supplier_key")
    p = clean_products.join(supp, "supplier_id", "left")
    value = (F.coalesce(F.col("stock_quantity").cast("decimal(10,0)"), F.lit(0).cast("decimal(10,0)"))
             * F.coalesce("unit_cost", F.lit(0).cast("decimal(14,4)")))
    return p.select(
        F.lit(int(as_of.strftime("%Y%m%d"))).alias("snapshot_date_key"), "product_id",
        stable_key("product_id").alias("product_key"), "supplier_key",
        F.col("stock_quantity").alias("quantity_on_hand"), value.cast("decimal(18,4)").alias("stock_value"))


def sales_wide(clean_lines: DataFrame, keyed_orders: DataFrame, prod_keys: DataFrame, dim_date_: DataFrame, dim_geo: DataFrame,
               dim_mode: DataFrame, dim_status: DataFrame) -> DataFrame:
    """The order-line sales fact (lines of kept orders with every dimension key resolved, NULL when unknown) with the
    dimension attributes that the analytic queries group by.

    A ``*_found`` flag tells whether a dimension has the line's key, where a matched row may still carry NULL
    attributes, so a query restricted to matched lines gives exactly the inner-join result. What belongs to an
    order is looked up once per order; the lines are shuffled only to meet their products and their orders.
    """
    d = dim_date_.select(F.col("date_key").alias("order_date_key"), "full_date", "year_number", "month_number",
                         "month_name")
    g = dim_geo.select("geography_key", "region", F.lit(True).alias("geography_found"))
    orders = (keyed_orders.drop("customer_id", "order_date", "ship_date").join(d, "order_date_key", "left")
              .join(g, "geography_key", "left").join(dim_mode, "ship_mode_key", "left").join(dim_status, "status_key", "left"))
    w = clean_lines.drop("source_updated_at").join(prod_keys, "product_id", "left").join(orders, "order_id")
    return w.withColumnsRenamed({"discount": "discount_rate", "sales": "sales_amount", "unit_price": "unit_price_amount",
                                 "cost": "cost_amount", "profit": "profit_amount"}).select(
        *FACT_SALES_COLUMNS, "full_date", "year_number", "month_number", "month_name", "customer_name", "segment",
        F.col("customer_key").isNotNull().alias("customer_found"), "product_name", "category",
        F.col("product_key").isNotNull().alias("product_found"), "region",
        F.coalesce("geography_found", F.lit(False)).alias("geography_found"), "ship_mode_code", "status_code")
