"""ERP views and maintenance jobs re-expressed over whole tables: lists, detail records, catalogue,
audit search and export, status sync, id assignment and accounting periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import ORDER_STATUSES, stable_key
from ..operators.dedup import latest_per_key
from ..operators.ranking import global_rank
from ..operators.scalar import with_totals
from ..operators.topk import top_k
from ..operators.versioned import upsert_frame
from .warehouse import run_date, warehouse


def _page(df: DataFrame, order: list[Column], offset: int = 0, limit: int | None = None, name: str = "position") -> DataFrame:
    """Number rows 1..n under ``order`` and keep positions offset+1..offset+limit.

    With a limit only offset+limit rows are ranked (distributed take-ordered); without one every row gets
    its global position from the distributed rank, never from a single-task window.
    """
    offset = max(int(offset or 0), 0)
    if limit is not None:
        ranked = top_k(df, order, offset + int(limit), name).withColumn(name, F.col(name).cast("bigint"))
    else:
        ranked = global_rank(df, order, name).withColumn(name, F.col(name).cast("bigint"))
    return ranked.where(F.col(name) > offset) if offset else ranked


def order_list(spark: SparkSession, source, offset: int = 0, limit: int | None = None, as_of=None) -> DataFrame:
    """Every deduplicated order with line count and totals, newest first, paged."""
    wh = warehouse(spark, source, as_of)
    totals = wh.clean_order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales").alias("_s"), F.sum("profit").alias("_p"))
    zero = F.lit(0).cast("decimal(14,4)")
    o = wh.dedup_orders.join(totals, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "ship_date", "current_status", "ship_mode",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("_s").cast("decimal(14,4)"), zero).alias("total_sales"),
        F.coalesce(F.col("_p").cast("decimal(14,4)"), zero).alias("total_profit"))
    paged = _page(o, [F.col("order_date").desc_nulls_last(), F.col("order_id").desc()], offset, limit)
    return paged.select("position", *[c for c in o.columns])


LINE_STRUCT = ["row_id", "product_id", "quantity", "discount", "sales", "unit_price", "cost", "profit"]


def order_detail(spark: SparkSession, source, as_of=None) -> DataFrame:
    """One nested record per order: header, lines sorted by row id, history by date (NULL last) then id."""
    wh = warehouse(spark, source, as_of)
    lines = wh.clean_order_lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(*LINE_STRUCT))).alias("lines"))
    hist = wh.clean_status_history.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("status_date").isNull().alias("k0"), F.col("status_date").alias("k1"), F.col("id").alias("k2"),
            "id", "status", "status_date", "updated_by"))).alias("_h"))
    hist = hist.select("order_id", F.transform("_h", lambda x: F.struct(
        x["id"].alias("id"), x["status"].alias("status"), x["status_date"].alias("status_date"),
        x["updated_by"].alias("updated_by"))).alias("history"))
    o = wh.dedup_orders.select("order_id", "customer_id", "order_date", "ship_date", "current_status", "ship_mode")
    j = o.join(lines, "order_id", "left").join(hist, "order_id", "left")
    line_t = T.ArrayType(wh.clean_order_lines.select(F.struct(*LINE_STRUCT).alias("s")).schema["s"].dataType)
    hist_t = T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("status", T.StringType()),
                                       T.StructField("status_date", T.TimestampNTZType()),
                                       T.StructField("updated_by", T.StringType())]))
    return j.select(*o.columns,
                    F.coalesce("lines", F.array().cast(line_t)).alias("lines"),
                    F.coalesce("history", F.array().cast(hist_t)).alias("history"))


def product_catalog(spark: SparkSession, source, category: str | None = None, as_of=None) -> DataFrame:
    """Clean products with their supplier's name, country and rating; optionally one category."""
    wh = warehouse(spark, source, as_of)
    p = wh.clean_products
    if category is not None:
        p = p.where(F.col("category") == F.lit(category))
    s = wh.clean_suppliers.select("supplier_id", "supplier_name", F.col("country").alias("supplier_country"),
                                  F.col("rating").alias("supplier_rating"))
    return p.join(s, "supplier_id", "left").select(
        "product_id", "product_name", "category", "sub_category", "unit_cost", "unit_price", "stock_quantity",
        "supplier_id", "supplier_name", "supplier_country", "supplier_rating")


def _with_sales(records: DataFrame, wh, kind: str, only: str | None = None) -> DataFrame:
    """The customers or products with what their sales lines add up to; ``only`` is the id of the one record asked for, if any.

    The lines are summed by their key before they meet the records, so only sums are joined.
    """
    key = f"{kind}_key"
    lines = wh.sales_wide.where(F.col(key).isNotNull() if only is None else F.col(key) == stable_key(F.lit(only)))
    sales = lines.groupBy(key).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("quantity"), F.sum("sales_amount").cast("double").alias("revenue"),
        F.min("full_date").alias("first_order_date"), F.max("full_date").alias("last_order_date"))
    return records.withColumn(key, stable_key(f"{kind}_id")).join(sales, key, "left").select(
        *records.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "quantity", "revenue")), "first_order_date", "last_order_date")


def product_detail(spark: SparkSession, source, product_id: str | None = None, as_of=None) -> DataFrame:
    """One catalogue product with its supplier and its sales so far (every product when no id is given)."""
    p = product_catalog(spark, source, as_of=as_of)
    return _with_sales(p if product_id is None else p.where(F.col("product_id") == F.lit(product_id)), warehouse(spark, source, as_of), "product", product_id)


def supplier_products(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Each clean supplier with its products sorted by name (NULL last) then id."""
    wh = warehouse(spark, source, as_of)
    prods = wh.clean_products.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("product_name").isNull().alias("k0"), F.col("product_name").alias("k1"),
            F.col("product_id").alias("k2")))).alias("_p"))
    prods = prods.select("supplier_id", F.transform("_p", lambda x: F.struct(
        x["k2"].alias("product_id"), x["k1"].alias("product_name"))).alias("products"))
    t = T.ArrayType(T.StructType([T.StructField("product_id", T.StringType()), T.StructField("product_name", T.StringType())]))
    j = wh.clean_suppliers.select("supplier_id", "supplier_name").join(prods, "supplier_id", "left")
    arr = F.coalesce("products", F.array().cast(t))
    return j.select("supplier_id", "supplier_name", F.size(arr).cast("int").alias("product_count"), arr.alias("products"))


def audit_search(spark: SparkSession, source, entity_type=None, entity_id=None, action=None, actor_username=None,
                 source_service=None, from_ts=None, to_ts=None, offset: int = 0, limit: int | None = None,
                 as_of=None) -> DataFrame:
    """Audit rows matching the given filters (absent ones do not filter), newest first, with the total."""
    wh = warehouse(spark, source, as_of)
    a = wh.source("audit_trail")
    for c, v in (("entity_type", entity_type), ("entity_id", entity_id), ("action", action),
                 ("actor_username", actor_username), ("source_service", source_service)):
        if v is not None:
            a = a.where(F.col(c) == F.lit(v))
    if from_ts is not None:
        a = a.where(F.col("created_at") >= F.lit(from_ts).cast("timestamp_ntz"))
    if to_ts is not None:
        a = a.where(F.col("created_at") <= F.lit(to_ts).cast("timestamp_ntz"))
    a = a.select("audit_id", "entity_type", "entity_id", "action", "actor_username", "source_service", "created_at")
    total = a.agg(F.count(F.lit(1)).alias("total"))
    paged = _page(a, [F.col("created_at").desc(), F.col("audit_id").desc()], offset, limit)
    joined = with_totals(paged, total)
    return joined.select("position", "total", "audit_id", "entity_type", "entity_id", "action", "actor_username",
                         "source_service", "created_at")


AUDIT_EXPORT_COLUMNS = ["audit_id", "created_at", "entity_type", "entity_id", "action", "actor_user_id",
                        "actor_username", "request_id", "source_service", "before_state", "after_state"]


def _quoted(c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(F.lit(""))


def audit_csv_lines(audit: DataFrame) -> DataFrame:
    fields = []
    for c in AUDIT_EXPORT_COLUMNS:
        v = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if c == "created_at" else F.col(c).cast("string")
        fields.append(_quoted(v))
    return audit.select("audit_id", F.concat_ws(",", *fields).alias("csv_line"))


def export_audit_csv(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The audit log as CSV lines: present values quoted with inner quotes doubled, NULL as an empty field."""
    return audit_csv_lines(warehouse(spark, source, as_of).source("audit_trail"))


def sync_current_status(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Each order's current status replaced by its latest history status (NULL dates/ids rank first)."""
    wh = warehouse(spark, source, as_of)
    latest = latest_per_key(wh.clean_status_history.select("order_id", "status_date", "id", "status"),
                            ["order_id"], [("status_date", "first"), ("id", "first")])
    latest = latest.select("order_id", F.col("status").alias("_new"), F.lit(True).alias("_has"))
    o = wh.dedup_orders.select("order_id", "current_status").join(latest, "order_id", "left")
    new = F.when(F.col("_has").isNotNull(), F.col("_new")).otherwise(F.col("current_status"))
    return o.select("order_id", new.alias("current_status"),
                    (~new.eqNullSafe(F.col("current_status"))).alias("status_changed"))


def assign_customer_ids(spark: SparkSession, source, as_of=None) -> DataFrame:
    """New ids 'CU-' + (highest numeric suffix + i) for customers that arrive without an id."""
    wh = warehouse(spark, source, as_of)
    snaps = wh.source("customer_snapshots")
    suffix = F.regexp_extract("customer_id", r"^[A-Z]{2}-([0-9]+)$", 1)
    m = snaps.where(F.col("customer_id").isNotNull()).agg(
        F.coalesce(F.max(F.when(suffix != "", suffix.cast("decimal(38,0)"))), F.lit(0).cast("decimal(38,0)")).alias("_m"))
    new = snaps.where(F.col("customer_id").isNull()).distinct()
    first = ["created_at", "updated_at", "customer_name", "email"]
    order = [F.col(c).asc_nulls_last() for c in first + [c for c in snaps.columns if c not in first]]
    ranked = global_rank(new, order, "_i")
    j = with_totals(ranked, m)
    num = (F.col("_m") + F.col("_i")).cast("decimal(38,0)").cast("string")
    padded = F.when(F.length(num) < 5, F.lpad(num, 5, "0")).otherwise(num)
    return j.select(F.concat(F.lit("CU-"), padded).alias("new_customer_id"), "customer_name", "email",
                    "created_at", "updated_at")


def accounting_periods_for(spark: SparkSession, as_of: dt.date) -> DataFrame:
    """The previous month (closed at as_of) and the current month (open) as period rows."""
    cur = as_of.replace(day=1)
    prev = (cur - dt.timedelta(days=1)).replace(day=1)
    rows = [(prev, "closed", dt.datetime.combine(as_of, dt.time())), (cur, "open", None)]
    df = spark.createDataFrame([(d, s, c) for d, s, c in rows], "start_date date, status string, closed_at timestamp_ntz")
    return df.select(F.date_format("start_date", "yyyyMM").alias("period_code"), "start_date",
                     F.last_day("start_date").alias("end_date"), "status", "closed_at")


def seed_accounting_periods(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The accounting periods after upserting the previous (closed) and current (open) month by code."""
    wh = warehouse(spark, source, as_of)
    periods = wh.source("fiscal_periods")
    return upsert_frame(periods, accounting_periods_for(spark, run_date(wh, as_of)), ["period_code"])


def customer_list(spark: SparkSession, source, segment: str | None = None, offset: int = 0, limit: int | None = None,
                  as_of=None) -> DataFrame:
    """Clean customers, optionally one segment, numbered by name then id and paged."""
    wh = warehouse(spark, source, as_of)
    c = wh.clean_customers.select("customer_id", "customer_name", "segment", "city", "state", "region", "email")
    if segment is not None:
        c = c.where(F.col("segment") == F.lit(segment))
    paged = _page(c, [F.col("customer_name").asc_nulls_last(), F.col("customer_id").asc()], offset, limit)
    return paged.select("position", *c.columns)


def customer_detail(spark: SparkSession, source, customer_id: str | None = None, as_of=None) -> DataFrame:
    """One clean customer by id with their orders so far (every customer when no id is given)."""
    wh = warehouse(spark, source, as_of)
    c = wh.clean_customers
    return _with_sales(c if customer_id is None else c.where(F.col("customer_id") == F.lit(customer_id)), wh, "customer", customer_id)


def supplier_list(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Clean suppliers numbered by name then id."""
    s = warehouse(spark, source, as_of).clean_suppliers.select(
        "supplier_id", "supplier_name", "country", "contact_email", "rating", "lead_time_days", "active")
    paged = _page(s, [F.col("supplier_name").asc_nulls_last(), F.col("supplier_id").asc()])
    return paged.select("position", *s.columns)


def order_cycle_times(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per order: when it first reached each workflow status, and the hours from draft to shipping and closing.

    One aggregate over the clean history (combined map-side, so a long history of one order is not a
    single task); a duration is NULL when either end was never reached or precedes the start.
    """
    wh = warehouse(spark, source, as_of)
    h = wh.clean_status_history.where(F.col("order_id").isNotNull() & F.col("status_date").isNotNull())
    firsts = [F.min(F.when(F.col("status") == s, F.col("status_date"))).alias(f"{s.lower()}_at") for s in ORDER_STATUSES]
    per_order = h.groupBy("order_id").agg(*firsts)

    def hours(start: str, end: str) -> Column:
        # days and clock times apart, so that no time zone's clock change counts
        clock = [F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c) for c in (end, start)]
        secs = F.datediff(end, start) * 86400 + clock[0] - clock[1]
        return F.when(secs >= 0, secs / 3600.0)

    return per_order.select("*", hours("draft_at", "shipped_at").alias("hours_to_ship"),
                            hours("draft_at", "closed_at").alias("hours_to_close"))
