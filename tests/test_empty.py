"""Every query runs on empty source tables; one-row summaries still return one row."""

import datetime as dt
import inspect
from decimal import Decimal as D

import pytest

from helpers import T0, empty_sources, sources
from salesmart.plans import analytics, loads
from salesmart.plans.warehouse import Warehouse
ONE_ROW = {"kpis", "month_over_month", "period_summary", "eda_order_summary", "eda_product_summary",
           "eda_temporal_summary", "anomaly_stats", "warehouse_volumes", "integrity_checks"}


@pytest.fixture(scope="module")
def empty_warehouse(spark):
    return Warehouse(spark, empty_sources(spark), materialize=False)


def test_month_over_month_without_previous_month(spark):
    base = {"customer_id": "C", "etl_loaded_at": T0}
    orders = [dict(base, order_id="O1", order_date=dt.date(2024, 3, 5)), dict(base, order_id="O2", order_date=dt.date(2024, 1, 5))]
    lines = [{"row_id": 1, "order_id": "O1", "sales": D("10"), "etl_loaded_at": T0},
             {"row_id": 2, "order_id": "O2", "sales": D("5"), "etl_loaded_at": T0}]
    r = analytics.month_over_month(spark, sources(spark, order_snapshots=orders, order_line_snapshots=lines)).first()
    assert (r.anchor_date, r.cur_revenue, r.prev_revenue, r.cur_orders, r.prev_orders) == (dt.date(2024, 3, 5), 10.0, 0.0, 1, 0)
    assert r.revenue_change_pct is None and r.prev_avg_line == 0.0
