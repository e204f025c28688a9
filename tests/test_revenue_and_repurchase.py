"""Effects explain the whole change in revenue; chances of repurchase know only the past and beat the average."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import T0, sources
from salesmart.plans.bridge import revenue_bridge
from salesmart.plans.repurchase import repurchase_scores


def shop(spark, sold):
    """One line an order, from (customer, product, day, quantity, amount); made up for the test."""
    orders = [{"order_id": str(i), "customer_id": c, "order_date": day, "etl_loaded_at": T0} for i, (c, _, day, _, _) in enumerate(sold)]
    lines = [{"row_id": i, "order_id": str(i), "product_id": p, "quantity": n, "sales": amount and Decimal(amount), "etl_loaded_at": T0} for i, (_, p, _, n, amount) in enumerate(sold)]
    products = [{"product_id": p, "category": None if p == "?" else p[0], "etl_loaded_at": T0} for p in {s[1] for s in sold}]
    customers = [{"customer_id": c, "customer_name": c, "etl_loaded_at": T0} for c in {s[0] for s in sold}]
    return sources(spark, order_snapshots=orders, order_line_snapshots=lines, product_snapshots=products, customer_snapshots=customers)


def test_effects_of_price_quantity_and_range(spark):
    before, now = dt.date(2023, 12, 31), dt.date(2024, 1, 1)
    sold = [("C", "A1", before, 10, 100), ("C", "A1", now, 20, 300), ("C", "A2", now, 1, 7), ("C", "A3", before, 2, 8), ("C", "A4", before, 0, 5), ("C", "A4", now, 3, 9),
            ("C", "?", now, None, None), ("C", "A1", dt.date(2022, 12, 31), 1, 1000), ("C", "A1", dt.date(2025, 1, 1), 1, 1000)]
    rows = {r.category: tuple(r)[1:] for r in revenue_bridge(spark, shop(spark, sold)).collect()}
    assert rows == {"A": (113.0, 100.0, 100.0, 7.0, -8.0, 4.0, 316.0), None: (0.0,) * 7}


def test_scores_of_a_small_shop(spark):
    day = dt.date(2024, 10, 1)
    sold = [("old", "A", day - dt.timedelta(days=n), 1, 1) for n in (1, 90, 91, 2000)] + [("back", "A", day - dt.timedelta(days=1), 1, 1), ("back", "A", day + dt.timedelta(days=89), 1, 1)]
    late = [("new", "A", day, 1, 1), ("old", "A", day + dt.timedelta(days=90), 1, 1)]
    score = lambda sold: {r.customer_id: tuple(r)[1:] for r in repurchase_scores(spark, shop(spark, sold)).collect()}
    full, past = score(sold + late), score([s for s in sold if s[2] < day])
    assert {c: r[:2] for c, r in full.items()} == {"old": (4, False), "back": (1, True)}
    assert {c: r[:2] for c, r in past.items()} == {"old": (4, None), "back": (1, None)}
    assert all(full[c][2] == past[c][2] and 0 < full[c][2] < 1 for c in full)
    assert {c: r[2] for c, r in score([("only", "A", day - dt.timedelta(days=1), 1, 1)]).items()} == {"only": 0.5}


@pytest.mark.parametrize("as_of", ["2024-10-01", "2024-04-01"])
def test_scores_are_better_than_the_true_average(spark, data_root, as_of):
    scores = repurchase_scores(spark, os.path.join(data_root, "sf0.01"), as_of=as_of).withColumn("came", F.col("ordered_again").cast("double"))
    error, spread, customers = scores.agg(F.avg(F.pow(F.expr("probability - came"), F.lit(2))), F.var_pop("came"), F.count("*")).first()
    assert customers >= 400 and error <= 0.95 * spread
