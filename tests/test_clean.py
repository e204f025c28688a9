import datetime as dt
import unicodedata

from helpers import T0, sources, table
from salesmart.operators.dedup import latest_per_key
from salesmart.plans import staging
from salesmart.plans.clean import clean_customers, clean_order_lines
from salesmart.plans.warehouse import Warehouse


def test_null_updated_at_wins_for_customers_and_loses_for_lines(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    cust = table(spark, "customer_snapshots", [
        {"customer_id": "C1", "customer_name": "old", "updated_at": t1, "etl_loaded_at": t1},
        {"customer_id": "C1", "customer_name": "null-ts", "updated_at": None, "etl_loaded_at": t1},
        {"customer_id": "C1", "customer_name": "new", "updated_at": t2, "etl_loaded_at": t2},
        {"customer_id": None, "customer_name": "no id", "updated_at": t2, "etl_loaded_at": t2},
    ])
    assert [r.customer_name for r in clean_customers(cust).collect()] == ["null-ts"]
    lines = table(spark, "order_line_snapshots", [
        {"row_id": 1, "quantity": 1, "updated_at": t1, "etl_loaded_at": t1},
        {"row_id": 1, "quantity": 2, "updated_at": None, "etl_loaded_at": t2},
        {"row_id": 1, "quantity": 3, "updated_at": t2, "etl_loaded_at": t1},
    ])
    assert [r.quantity for r in clean_order_lines(lines).collect()] == [3]


def test_ties_go_to_later_load_then_greatest_row_and_repeats_count_once(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    rows = [
        {"customer_id": "C1", "customer_name": "a", "updated_at": t1, "etl_loaded_at": t1},
        {"customer_id": "C1", "customer_name": "b", "updated_at": t1, "etl_loaded_at": t2},
        {"customer_id": "C2", "customer_name": "x", "segment": None, "updated_at": t1, "etl_loaded_at": t1},
        {"customer_id": "C2", "customer_name": "x", "segment": "S", "updated_at": t1, "etl_loaded_at": t1},
        {"customer_id": "C3", "customer_name": "dup", "updated_at": t1, "etl_loaded_at": t1},
        {"customer_id": "C3", "customer_name": "dup", "updated_at": t1, "etl_loaded_at": t1},
    ]
    out = {r.customer_id: r for r in clean_customers(table(spark, "customer_snapshots", rows)).collect()}
    assert out["C1"].customer_name == "b"
    assert out["C2"].segment == "S"
    assert len(out) == 3


def test_normalisation_trims_spaces_only_and_keeps_unicode_forms(spark):
    nfc, nfd = unicodedata.normalize("NFC", "Cafe\u0301"), unicodedata.normalize("NFD", "Caf\u00e9")
    rows = [{"customer_id": f"C{i}", "customer_name": n, "email": e, "etl_loaded_at": T0}
            for i, (n, e) in enumerate([(f"  {nfc} ", " A@B.EXAMPLE "), (nfd, None), ("\tTab", "x@y.z")])]
    out = {r.customer_id: r for r in clean_customers(table(spark, "customer_snapshots", rows)).collect()}
    assert out["C0"].customer_name_normalized == "caf\u00e9"
    assert out["C0"].email_normalized == "a@b.example"
    assert out["C1"].customer_name_normalized == "cafe\u0301"
    assert out["C1"].customer_name_normalized != out["C0"].customer_name_normalized
    assert out["C2"].customer_name_normalized == "\ttab"


def test_bad_dates_are_rejected_and_clean_orders_disjoint(spark):
    d = dt.date(2024, 5, 10)
    rows = [
        {"order_id": "O1", "order_date": d, "ship_date": d - dt.timedelta(days=3), "etl_loaded_at": T0},
        {"order_id": "O2", "order_date": d, "ship_date": d, "etl_loaded_at": T0},
        {"order_id": "O3", "order_date": None, "ship_date": d, "etl_loaded_at": T0},
        {"order_id": "O4", "order_date": d, "ship_date": None, "etl_loaded_at": T0},
    ]
    src = sources(spark, order_snapshots=rows)
    rej = staging.reject_bad_dates(spark, src).collect()
    assert [(r.order_id, r.days_early) for r in rej] == [("O1", 3)]
    kept = sorted(r.order_id for r in staging.clean_orders(spark, src).collect())
    assert kept == ["O2", "O3", "O4"]


def test_hot_key_dedup_has_partial_aggregation(spark, capsys):
    rows = [{"customer_id": "HOT", "customer_name": "n", "updated_at": T0, "etl_loaded_at": T0}] * 50
    df = table(spark, "customer_snapshots", rows)
    out = latest_per_key(df, ["customer_id"], [("updated_at", "first"), ("etl_loaded_at", "last")])
    out.explain()
    assert "partial_max" in capsys.readouterr().out
    assert out.count() == 1


def test_columns_that_cannot_change_the_clean_lines_are_not_read(spark, data_root, capsys):
    lines = spark.read.parquet(f"{data_root}/sf0.001/order_line_snapshots.parquet")
    clean_order_lines(lines).explain()
    plan = capsys.readouterr().out
    assert "profit" in plan and "created_at" not in plan and "etl_run_id" not in plan


def test_chosen_columns_come_from_the_same_winner_as_the_whole_row(spark):
    df = spark.createDataFrame([("a", 1, 5, "x", 1), ("a", 1, 4, "z", 9), ("a", 1, 5, "y", 0), ("b", 2, None, "w", 3)],
                               "k string, at int, first int, second string, third int")
    whole = latest_per_key(df, ["k"], [("at", "last")])
    for columns in (["third"], ["second", "k"], ["first", "at"], ["at", "k"], ["k"]):
        found = latest_per_key(df, ["k"], [("at", "last")], columns=columns).collect()
        assert sorted(found, key=repr) == sorted(whole.select(*columns).collect(), key=repr)


def test_sales_lines_are_written_once_for_the_fact_and_the_wide_table(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/sf0.001", materialize=True)
    assert sorted(wh.fact_sales.inputFiles()) == sorted(wh.sales_wide.inputFiles())


def test_a_part_of_the_sales_fact_narrows_the_wide_table(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/sf0.001")
    part = wh.fork({"fact_sales": wh.fact_sales.where("row_id % 3 = 0")})
    assert 0 < part.sales_wide.count() == part.fact_sales.count() < wh.sales_wide.count()
