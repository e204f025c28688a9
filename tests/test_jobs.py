import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from helpers import T0, sources
from salesmart.plans import changes, jobs
from salesmart.sources import sinks


def tmp():
    return tempfile.mkdtemp(prefix="jobs-", dir="/tmp")


def test_line_batches_resume_and_match_one_pass(spark):
    mk = lambda rid, q, run, up: {"row_id": rid, "quantity": q, "etl_run_id": run, "updated_at": up, "etl_loaded_at": T0}
    snaps = [mk(1, 1, None, T0), mk(1, 2, "run-a", None), mk(2, 5, "run-b", T0), mk(2, 6, "run-a", T0 + dt.timedelta(1)),
             mk(3, 7, "run-a", T0), mk(3, 8, "run-a", T0 + dt.timedelta(1))]
    src = sources(spark, order_line_snapshots=snaps)
    target = tmp()
    out = jobs.apply_line_batches(spark, src, target)
    expected = changes.merge_order_line_batches(spark, src)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in expected.collect())
    again = jobs.apply_line_batches(spark, src, target)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())
    assert len(os.listdir(f"{target}/order_lines")) == 3


def test_supplier_import_upserts_and_periods_are_written(spark):
    feed = [{"line_no": 1, "supplier_id": "S1", "supplier_name": "A"}, {"line_no": 2, "supplier_id": "", "supplier_name": "x"}]
    src = sources(spark, supplier_feed=feed)
    target = tmp()
    rep = {r.table_name: r.row_count for r in jobs.import_supplier_feed_job(spark, src, target).collect()}
    assert rep == {"suppliers": 1, "supplier_feed": 1}
    jobs.import_supplier_feed_job(spark, src, target)
    periods = jobs.seed_periods_job(spark, src, target, as_of="2025-03-15")
    assert sorted((r.period_code, r.status) for r in periods.collect()) == [("202502", "closed"), ("202503", "open")]


def test_scd2_job_keeps_history(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 8, 1)
    v1 = [{"customer_id": "C", "customer_name": "a", "updated_at": early, "etl_loaded_at": early}]
    v2 = v1 + [{"customer_id": "C", "customer_name": "b", "updated_at": late, "etl_loaded_at": late}]
    target = tmp()
    jobs.customer_scd2_job(spark, sources(spark, customer_snapshots=v1), target, as_of="2024-02-01")
    out = jobs.customer_scd2_job(spark, sources(spark, customer_snapshots=v2), target, as_of="2024-09-01").orderBy("valid_from").collect()
    assert [(r.customer_name, r.is_current) for r in out] == [("a", False), ("b", True)]
    assert out[0].valid_to == out[1].valid_from == dt.datetime(2024, 9, 1)


def test_audit_export_file_has_header_and_newest_first(spark):
    rows = [{"audit_id": i, "entity_type": "order", "entity_id": f"O{i}", "action": "create", "created_at": T0 + dt.timedelta(hours=h)}
            for i, h in ((1, 5), (2, 0), (3, 0))]
    path = tmp() + "/audit"
    jobs.export_audit_csv_job(spark, sources(spark, audit_trail=rows), path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0]), encoding="utf-8").read().splitlines()
    assert text[0].startswith("audit_id,created_at")
    assert [t.split(",")[0] for t in text[1:]] == ['"1"', '"3"', '"2"']


def test_results_read_back_by_header(spark):
    path = tmp() + "/res"
    df = spark.createDataFrame([("Acme, Inc", D("1.50"))], "name string, amount decimal(10,2)")
    sinks.write_csv(df, path, single_file=True)
    back = sinks.read_results(spark, path, "name string, amount decimal(10,2)").collect()
    assert [tuple(r) for r in back] == [("Acme, Inc", D("1.50"))]


def test_purge_job_writes_kept_and_quarantined_rows(spark):
    d = dt.date(2024, 5, 10)
    orders = [{"order_id": "BAD", "order_date": d, "ship_date": d - dt.timedelta(days=1), "etl_loaded_at": T0},
              {"order_id": "OK", "order_date": d, "ship_date": d, "etl_loaded_at": T0}]
    lines = [{"row_id": 1, "order_id": "BAD", "etl_loaded_at": T0}, {"row_id": 2, "order_id": "OK", "etl_loaded_at": T0},
             {"row_id": 3, "order_id": "GHOST", "etl_loaded_at": T0}]
    hist = [{"id": 1, "order_id": "BAD", "etl_loaded_at": T0}, {"id": 2, "order_id": None, "etl_loaded_at": T0}]
    rep = {r.table_name: (r.row_count, r.status) for r in jobs.purge_rejected_orders_job(
        spark, sources(spark, order_snapshots=orders, order_line_snapshots=lines, status_history=hist), tmp()).collect()}
    assert rep == {"orders": (1, "removed 1"), "order_lines": (2, "removed 1"), "status_history": (1, "removed 1")}
