"""Results do not depend on how many shuffle partitions the session uses."""

import pytest

from salesmart.mining import anomaly, eda, rfm
from salesmart.plans import analytics, changes, cube, erp, validation
from salesmart.plans.warehouse import Warehouse

QUERIES = [analytics.kpis, analytics.top_products, erp.order_list, validation.invalid_transitions,
           changes.customer_scd2_history, rfm.rfm_scores, eda.sales_boxplot, anomaly.isolation_forest]


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def results_by_partitions(spark, data_root):
    src = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = {}
    try:
        for parts in (1, 13):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            wh = Warehouse(spark, src)
            out[parts] = {q.__name__: rows(q(spark, wh)) for q in QUERIES}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    return out


@pytest.mark.parametrize("name", [q.__name__ for q in QUERIES])
def test_same_result_under_1_and_13_partitions(results_by_partitions, name):
    assert results_by_partitions[1][name] == results_by_partitions[13][name]


def test_cube_shuffles_cells_but_not_their_copies_for_every_level(spark, data_root, monkeypatch):
    monkeypatch.setattr(cube, "CELLS_A_TASK", 100)
    wh = Warehouse(spark, f"{data_root}/sf0.001")
    plan = cube.build_cube(wh)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert not [line for line in shuffles if "customer_key" in line and "level" in line]
    parts = -(-cube.customer_sums(wh).count() // 100)
    assert parts > 4 and [line for line in shuffles if "customer_key" in line and f", {parts})" in line.replace(", REPARTITION_BY_NUM", ")")]


@pytest.mark.parametrize("kind", ["product", "customer"])
def test_sales_lines_are_summed_before_they_meet_the_records(spark, data_root, kind):
    wh = Warehouse(spark, f"{data_root}/sf0.001")
    detail = getattr(erp, f"{kind}_detail")
    every = detail(spark, wh)
    plan = every._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Join" not in plan.split("Aggregate", 1)[1]
    sold = every.where("orders > 1").orderBy(f"{kind}_id").first()
    assert detail(spark, wh, sold[f"{kind}_id"]).collect() == [sold]
