"""Laws the approximate, sampled and learned queries must keep, checked on the smallest tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.mining import anomaly, rfm
from salesmart.plans import analytics
from salesmart.plans.warehouse import warehouse


@pytest.fixture(scope="module")
def src(data_root):
    return f"{data_root}/sf0.001"


def test_approx_distinct_within_bounds(spark, src):
    wh = warehouse(spark, src)
    a = analytics.approx_distinct_counts(spark, src).toPandas()
    ex = (analytics.sales_with_dates(wh).groupBy("year_number", "month_number")
          .agg(F.count_distinct("customer_key").alias("c"), F.count_distinct("order_id").alias("o")).toPandas())
    m = a.merge(ex, on=["year_number", "month_number"])
    for col, exact in (("approx_customers", "c"), ("approx_orders", "o")):
        rel = (m[col] - m[exact]).abs() / m[exact]
        assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.10


def test_approx_quantiles_rank_bounds(spark, src):
    wh = warehouse(spark, src)
    q = analytics.approx_line_amount_quantiles(spark, src).toPandas()
    vals = wh.sales_wide.where("sales_amount is not null").select("category", F.col("sales_amount").cast("double").alias("v")).toPandas()
    for _, r in q.iterrows():
        g = vals[vals.category.isna()] if r.category is None else vals[vals.category == r.category]
        s = np.sort(g.v.to_numpy())
        n = len(s)
        assert r.n_values == n and r.p50 <= r.p90 <= r.p99
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = np.searchsorted(s, r[col], "left") + 1, np.searchsorted(s, r[col], "right")
            assert r[col] in set(s) and lo - 1 - 0.01 * n <= p * n <= hi + 0.01 * n + 1


def test_quick_sample_size_and_whole_orders(spark, src):
    wh = warehouse(spark, src)
    qs = analytics.quick_mode_sample(spark, src, 10)
    n_orders = wh.fact_sales.select("order_id").distinct().count()
    picked = qs.select("order_id").distinct().count()
    assert abs(picked - n_orders * 0.1) <= 4 * math.sqrt(n_orders * 0.1 * 0.9)
    assert wh.fact_sales.join(qs.select("order_id").distinct(), "order_id").count() == qs.count()


def test_shares_and_flag_rate(spark, src):
    assert rfm.rfm_segment_stats(spark, src).toPandas().percentage.sum() == pytest.approx(100)
    rate = anomaly.isolation_forest(spark, src).toPandas().is_anomaly.mean()
    assert 0.04 <= rate <= 0.06
