"""Dashboards: every panel of a page as one JSON row, computed from the pre-joined sales table.

The sales table is joined once per load and written clustered by order date; each panel is a small
aggregate reading only the columns it needs (fixed domains, top-k lists or per-day rows), and the panels
of a page run as concurrent Spark jobs. Nothing caches the fact itself, whose size grows with the data.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import analytics as A
from .warehouse import warehouse


SCHEMA = "panel string, n_rows bigint, payload string"


def _computed(panels: dict[str, DataFrame], parallelism: int = 8) -> list[tuple[str, int, str]]:
    """Compute every panel as its own Spark job, concurrently: its name, row count and rows as JSON.

    Panels are small by definition (fixed domains, top-k lists, one row per day), so each is reduced to
    one JSON row on the cluster and only those rows are gathered.
    """
    def one(item):
        name, df = item
        r = df.agg(F.count(F.lit(1)).alias("n_rows"), F.to_json(F.collect_list(F.struct(*df.columns))).alias("payload")).first()
        return name, r["n_rows"], r["payload"]

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(panels)))) as pool:
        return list(pool.map(one, panels.items()))


def strategic_dashboard(spark: SparkSession, source, as_of=None) -> DataFrame:
    """KPIs, month-over-month change, segments, regions, top products and the monthly trend."""
    wh = warehouse(spark, source, as_of)
    return spark.createDataFrame(_computed({
        "kpis": A.kpis(spark, wh), "month_over_month": A.month_over_month(spark, wh),
        "segments": A.segment_performance(spark, wh), "regions": A.region_performance(spark, wh, 10),
        "top_products": A.top_products(spark, wh, 10), "monthly_trend": A.monthly_trend(spark, wh)}), SCHEMA)


def tactical_dashboard(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Daily sales, category, status and ship-mode performance, and the 30/60/90/all-day summaries."""
    wh = warehouse(spark, source, as_of)
    daily = wh.table("daily_sales", lambda: A.daily_sales(spark, wh))  # the period summaries read these days, not the fact
    panels = {"daily_sales": daily, "categories": A.category_performance(spark, wh),
              "statuses": A.status_summary(spark, wh), "ship_modes": A.ship_mode_performance(spark, wh)}
    for days in (30, 60, 90, "all"):
        panels[f"period_{days}"] = A.period_summary_of(daily, days)
    return spark.createDataFrame(_computed(panels), SCHEMA)


def operational_dashboard(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Recent orders, lowest stock, transition counts, last-30-day regions and the operational counters."""
    wh = warehouse(spark, source, as_of)
    transitions = wh.fact_status_transition.join(wh.dim_order_status, "status_key").groupBy("status_code").agg(
        F.count(F.lit(1)).alias("transitions"))
    panels = _computed({
        "recent_orders": A.recent_orders(spark, wh, 50), "lowest_stock": A.lowest_stock(spark, wh, 20),
        "transition_counts": transitions, "regions_last_30_days": A.region_last_30_days(spark, wh)})
    # the counters sum up what the page shows, so they come from its panels
    sizes = {name: n for name, n, _ in panels}
    low_stock = next(json.loads(payload) for name, _, payload in panels if name == "lowest_stock")
    counters = {"orders_listed": sizes["recent_orders"], "low_stock_products": sum(p["quantity_on_hand"] < 10 for p in low_stock),
                "transition_kinds": sizes["transition_counts"], "active_regions": sizes["regions_last_30_days"]}
    return spark.createDataFrame([*panels, ("counters", 1, json.dumps([counters], separators=(",", ":")))], SCHEMA)
