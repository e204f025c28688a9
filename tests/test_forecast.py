"""Forecasts never look ahead, cover every month asked for, and are no worse than last year's sales."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import T0, sources
from salesmart.plans.forecast import monthly_revenue, sales_forecast


def shop(spark, amounts: dict[dt.date, float]):
    """One order a date; made up for the test."""
    orders = [{"order_id": str(day), "order_date": day, "etl_loaded_at": T0} for day in amounts]
    lines = [{"row_id": i, "order_id": str(day), "product_id": "P", "sales": amount, "etl_loaded_at": T0} for i, (day, amount) in enumerate(amounts.items())]
    products = [{"product_id": "P", "category": "Paper", "etl_loaded_at": T0}]
    return sources(spark, order_snapshots=orders, order_line_snapshots=lines, product_snapshots=products)


def forecasts(spark, amounts, **params):
    rows = sales_forecast(spark, shop(spark, {d: Decimal(a) for d, a in amounts.items()}), **params).collect()
    return {r.month: (r.actual_revenue, r.forecast_revenue) for r in rows}


def test_seasons_are_repeated_and_the_future_is_unknown(spark):
    amounts = {dt.date(2021 + i // 12, i % 12 + 1, 5): 100 * (i % 12 + 1) for i in range(36)}
    found = forecasts(spark, amounts, horizon=14)
    assert len(found) == 26 and min(found) == dt.date(2023, 1, 1) and max(found) == dt.date(2025, 2, 1)
    assert found[dt.date(2023, 7, 1)] == (700.0, 700.0) and found[dt.date(2025, 2, 1)] == (None, 200.0)
    changed = forecasts(spark, {d: a if d < dt.date(2023, 7, 1) else 5000 for d, a in amounts.items()}, horizon=14)
    assert all(found[m][1] == changed[m][1] for m in found if m <= dt.date(2023, 7, 1))


def test_a_new_shop_has_forecasts_for_all_months(spark):
    found = forecasts(spark, {dt.date(2024, 5, 1): 10, dt.date(2024, 6, 1): 30})
    assert len(found) == 15 and found[dt.date(2023, 7, 1)] == (0.0, 0.0)
    assert found[dt.date(2024, 6, 1)] == (30.0, 10.0) and found[dt.date(2024, 9, 1)] == (None, 20.0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_errors_stay_near_those_of_repeating_last_year(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    revenue = monthly_revenue(spark, folder)
    ago = revenue.select("category", F.add_months("month", 12).alias("month"), F.col("revenue").alias("ago"))
    rows = sales_forecast(spark, folder).where("actual_revenue is not null").join(ago, ["category", "month"])
    ours, naive = rows.agg(F.sum(F.abs(F.expr("actual_revenue - forecast_revenue"))), F.sum(F.abs(F.expr("actual_revenue - ago")))).first()
    assert ours <= 1.1 * naive
