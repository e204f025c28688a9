"""Batch business-rule validation: the ERP's per-request checks run as jobs over whole tables.

Each check builds an array of broken rule names per record with plain column expressions and explodes
it, so one pass over a table finds every violation of every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import EMAIL_PATTERN, ORDER_STATUSES, blank_to_null, rule_list
from ..operators.lookup import resolve_by_name
from ..operators.ranking import with_neighbours
from .warehouse import warehouse


def _violations(df: DataFrame, id_cols: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
    return df.select(*id_cols, F.explode(rule_list(rules)).alias("rule"))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _bad_email(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).rlike(EMAIL_PATTERN)


def validate_order_lines(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Order-entry rules on clean order lines: quantity, discount, signs and amount consistency (0.05 tolerance)."""
    wh = warehouse(spark, source, as_of)
    q, d, s = F.col("quantity"), F.col("discount"), F.col("sales")
    p, c, pr = F.col("unit_price"), F.col("cost"), F.col("profit")
    one = F.lit(1).cast("decimal(8,4)")
    tol = F.lit(0.05).cast("decimal(8,4)")
    expected_sales = q.cast("decimal(10,0)") * p * (one - F.coalesce(d, F.lit(0).cast("decimal(8,4)")))
    rules = [
        ("QUANTITY", q.isNull() | (q <= 0)),
        ("DISCOUNT", d.isNotNull() & ((d < 0) | (d > 1))),
        ("UNIT_PRICE", p < 0),
        ("COST", c < 0),
        ("SALES", s < 0),
        ("SALES_MISMATCH", s.isNotNull() & p.isNotNull() & (q > 0) & (F.abs(s - expected_sales) > tol)),
        ("PROFIT_MISMATCH", pr.isNotNull() & s.isNotNull() & c.isNotNull() & (q > 0)
         & (F.abs(pr - (s - c * q.cast("decimal(10,0)"))) > tol)),
    ]
    return _violations(wh.clean_order_lines, ["row_id", "order_id"], rules)


def line_check_constraints(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Clean order lines the order-line table's CHECK constraint would reject, with the failing parts."""
    wh = warehouse(spark, source, as_of)
    rules = [
        ("quantity", F.col("quantity") <= 0),
        ("discount", (F.col("discount") < 0) | (F.col("discount") > 1)),
        ("sales", F.col("sales") < 0),
        ("unit_price", F.col("unit_price") < 0),
        ("cost", F.col("cost") < 0),
    ]
    return (wh.clean_order_lines.select("row_id", rule_list(rules).alias("failed"))
            .where(F.size("failed") > 0))


def validate_orders(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Order-entry rules on deduplicated order headers, including orders without any line."""
    wh = warehouse(spark, source, as_of)
    has_lines = wh.clean_order_lines.select("order_id").distinct().withColumn("_has", F.lit(True))
    o = wh.dedup_orders.join(has_lines, "order_id", "left")
    st = F.col("current_status")
    rules = [
        ("CUSTOMER_MISSING", _blank("customer_id")),
        ("ORDER_DATE_MISSING", F.col("order_date").isNull()),
        ("SHIP_BEFORE_ORDER", F.col("ship_date") < F.col("order_date")),
        ("NO_LINES", F.col("_has").isNull()),
        ("STATUS_INVALID", st.isNotNull() & ~st.isin(*ORDER_STATUSES)),
    ]
    return _violations(o, ["order_id"], rules)


def validate_products(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Catalogue rules on the latest product records."""
    wh = warehouse(spark, source, as_of)
    rules = [
        ("NAME_MISSING", _blank("product_name")),
        ("COST_NEGATIVE", F.col("unit_cost") < 0),
        ("PRICE_NEGATIVE", F.col("unit_price") < 0),
        ("STOCK_NEGATIVE", F.col("stock_quantity") < 0),
        ("REORDER_NEGATIVE", (F.col("reorder_level") < 0) | (F.col("reorder_quantity") < 0)),
    ]
    return _violations(wh.latest_products, ["product_id"], rules)


def validate_suppliers(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Supplier rules: name, e-mail shape, rating 0..5, non-negative lead time."""
    wh = warehouse(spark, source, as_of)
    r = F.col("rating")
    rules = [
        ("NAME_MISSING", _blank("supplier_name")),
        ("EMAIL_INVALID", _bad_email("contact_email")),
        ("RATING_RANGE", r.isNotNull() & ((r < 0) | (r > 5))),
        ("LEAD_TIME_NEGATIVE", F.col("lead_time_days") < 0),
    ]
    return _violations(wh.clean_suppliers, ["supplier_id"], rules)


def validate_customers(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Customer rules: name present, e-mail shape."""
    wh = warehouse(spark, source, as_of)
    rules = [("NAME_MISSING", _blank("customer_name")), ("EMAIL_INVALID", _bad_email("email"))]
    return _violations(wh.clean_customers, ["customer_id"], rules)


def duplicate_entities(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Customers, products and suppliers sharing their case-insensitive duplicate key with another record.

    Group sizes come from a count over the key (an aggregate joined back), not a self-join, so a key
    shared by many records never produces pairs.
    """
    wh = warehouse(spark, source, as_of)

    def dups(entity: str, df: DataFrame, id_col: str, name: str, other: Column) -> DataFrame:
        keyed = df.where(F.col(name).isNotNull()).select(
            F.col(id_col).alias("entity_id"), F.lower(name).alias("_k1"), other.alias("_k2"))
        sizes = keyed.groupBy("_k1", "_k2").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
        return keyed.join(sizes, ["_k1", "_k2"]).select(F.lit(entity).alias("entity"), "entity_id", "group_size")

    return (dups("customer", wh.clean_customers, "customer_id", "customer_name", F.coalesce(F.lower("email"), F.lit("")))
            .unionByName(dups("product", wh.clean_products, "product_id", "product_name", F.coalesce("supplier_id", F.lit(""))))
            .unionByName(dups("supplier", wh.clean_suppliers, "supplier_id", "supplier_name", F.coalesce(F.lower("country"), F.lit("")))))


def referential_orphans(spark: SparkSession, source, as_of=None) -> DataFrame:
    """References between clean staging tables that point at no existing parent."""
    wh = warehouse(spark, source, as_of)

    def orphans(relation: str, child: DataFrame, child_id: Column, ref: str, parents: DataFrame, parent_id: str) -> DataFrame:
        c = child.where(F.col(ref).isNotNull()).select(child_id.cast("string").alias("child_id"),
                                                       F.col(ref).alias("missing_parent_id"))
        p = parents.select(F.col(parent_id).alias("missing_parent_id"))
        return c.join(p, "missing_parent_id", "left_anti").select(F.lit(relation).alias("relation"), "child_id", "missing_parent_id")

    o, lines, prods, hist = wh.dedup_orders, wh.clean_order_lines, wh.clean_products, wh.clean_status_history
    return (orphans("order_customer", o, F.col("order_id"), "customer_id", wh.clean_customers, "customer_id")
            .unionByName(orphans("line_order", lines, F.col("row_id"), "order_id", o, "order_id"))
            .unionByName(orphans("line_product", lines, F.col("row_id"), "product_id", prods, "product_id"))
            .unionByName(orphans("product_supplier", prods, F.col("product_id"), "supplier_id", wh.clean_suppliers, "supplier_id"))
            .unionByName(orphans("history_order", hist, F.col("id"), "order_id", o, "order_id")))


def invalid_transitions(spark: SparkSession, source, as_of=None) -> DataFrame:
    """History steps that break the Draft -> Submitted -> Approved -> Shipped -> Closed workflow.

    Each step is compared with the one before it in the same order; the previous step is found by
    position, so an order with a huge history is still spread over many tasks.
    """
    wh = warehouse(spark, source, as_of)
    h = wh.clean_status_history.where(F.col("order_id").isNotNull() & F.col("status_date").isNotNull())
    h = with_neighbours(h, "order_id", ["status_date", "id"], ["status"]).withColumnRenamed("prev_status", "previous_status")
    first = F.col("_pos") == 1
    successor = F.create_map(*[x for a, b in zip(ORDER_STATUSES, ORDER_STATUSES[1:]) for x in (F.lit(a), F.lit(b))])
    st = F.col("status")
    valid = st.isNotNull() & st.isin(*ORDER_STATUSES)
    expected = successor[F.col("previous_status")]
    rule = (F.when(~valid | st.isNull(), F.lit("INVALID_STATUS"))
            .when(first & (st != "Draft"), F.lit("INVALID_TRANSITION"))
            .when(~first & (expected.isNull() | (expected != st)), F.lit("INVALID_TRANSITION")))
    return h.select("id", "order_id", "previous_status", "status", rule.alias("rule")).where(F.col("rule").isNotNull())


def closed_period_orders(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Deduplicated orders dated inside a closed accounting period (bounds inclusive).

    A range join made an equi-join: each closed period is expanded to the months it touches, orders
    join on their month, and the exact bounds are checked after the join.
    """
    wh = warehouse(spark, source, as_of)
    periods = wh.source("fiscal_periods").where((F.col("status") == "closed") & (F.col("start_date") <= F.col("end_date"))).select(
        "period_code", "start_date", "end_date",
        F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"),
                             F.expr("interval 1 month"))).alias("_month"))
    o = wh.dedup_orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", F.trunc("order_date", "month").alias("_month"))
    return (o.join(periods, "_month")
            .where((F.col("order_date") >= F.col("start_date")) & (F.col("order_date") <= F.col("end_date")))
            .select("order_id", "order_date", "period_code"))


def resolve_product_names(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Resolve inventory-feed product names to catalogue ids: RESOLVED, NOT_FOUND or AMBIGUOUS."""
    wh = warehouse(spark, source, as_of)
    feed = wh.source("stock_feed").select("line_no", blank_to_null("product_name").alias("product_name")).where(
        F.col("product_name").isNotNull())
    r = resolve_by_name(feed, F.col("product_name"), wh.clean_products, "product_name", "product_id")
    return r.select("line_no", "product_name", "status", "resolved_id", "match_count")


def resolve_names(lines: DataFrame, name_col: str, catalogue: DataFrame, cat_name: str, cat_id: str) -> DataFrame:
    """Resolve free-text names (customers, products or suppliers) on any lines to catalogue ids."""
    return resolve_by_name(lines, blank_to_null(name_col), catalogue, cat_name, cat_id)
