import datetime as dt
import tempfile

from pyspark.sql import functions as F

from helpers import T0, sources
from salesmart.operators.scd import scd2_merge
from salesmart.operators.versioned import VersionedTable, insert_absent_frame, upsert_frame
from salesmart.plans import changes, refresh


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_idempotent_and_never_deletes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    inc = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    once = upsert_frame(target, inc, ["k"])
    assert rows(once) == [(1, "a"), (2, "B"), (3, "c")]
    assert rows(upsert_frame(once, inc, ["k"])) == rows(once)


def test_null_safe_conflict_key_does_not_duplicate(spark):
    target = spark.createDataFrame([("O", None, 1)], "o string, s string, n int")
    inc = spark.createDataFrame([("O", None, 2)], "o string, s string, n int")
    assert rows(upsert_frame(target, inc, ["o", "s"], null_safe=True)) == [("O", None, 2)]
    assert rows(insert_absent_frame(target, inc, ["o"])) == [("O", None, 1)]


def test_versioned_table_reads_newest_committed_version(spark):
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-", dir="/tmp") + "/t")
    assert t.read() is None
    t.write(spark.createDataFrame([(1,)], "k int"))
    t.upsert(spark.createDataFrame([(2,)], "k int"), ["k"])
    assert t.committed_versions() == [1, 2]
    assert rows(t.read()) == [(1,), (2,)]
    assert rows(t.read(1)) == [(1,)]


def test_scd2_merge_closes_changed_rows_and_keeps_unchanged(spark):
    ts0 = dt.datetime(2024, 1, 1)
    dim = spark.createDataFrame([("A", "h1", ts0, None, True), ("B", "h2", ts0, None, True)],
                                "id string, h string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    inc = spark.createDataFrame([("A", "h1x"), ("B", "h2"), ("C", "h3")], "id string, h string")
    inc = inc.withColumn("valid_from", F.lit(None).cast("timestamp_ntz")).withColumn("valid_to", F.lit(None).cast("timestamp_ntz")).withColumn("is_current", F.lit(True))
    ts1 = dt.datetime(2025, 1, 1)
    out = rows(scd2_merge(dim, inc, "id", "h", ts1))
    assert out == [("A", "h1", ts0, ts1, False), ("A", "h1x", ts1, None, True), ("B", "h2", ts0, None, True),
                   ("C", "h3", ts1, None, True)]


def test_customer_history_versions(spark):
    t = lambda d: T0 + dt.timedelta(days=d)
    snaps = [{"customer_id": "C", "customer_name": n, "updated_at": t(d), "etl_loaded_at": t(d)} for n, d in
             [("a", 1), ("a", 2), ("b", 3), ("a", 4)]] + [{"customer_id": "C", "customer_name": "z", "updated_at": None, "etl_loaded_at": T0}]
    out = changes.customer_scd2_history(spark, sources(spark, customer_snapshots=snaps)).orderBy("valid_from").collect()
    assert [(r.customer_name, r.valid_from, r.valid_to, r.is_current) for r in out] == [
        ("a", t(1), t(3), False), ("b", t(3), t(4), False), ("a", t(4), None, True)]


def test_change_audit_and_checksums(spark):
    cut = "2024-07-01 00:00:00"
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 8, 1)
    snaps = [{"customer_id": "U", "customer_name": "u", "city": None, "updated_at": early, "etl_loaded_at": early},
             {"customer_id": "U", "customer_name": "u", "city": "X", "updated_at": late, "etl_loaded_at": late},
             {"customer_id": "S", "customer_name": "s", "updated_at": early, "etl_loaded_at": early},
             {"customer_id": "N", "customer_name": "n", "updated_at": late, "etl_loaded_at": late}]
    src = sources(spark, customer_snapshots=snaps)
    audit = {r.entity_id: r for r in changes.customer_change_audit(spark, src, cut).collect()}
    assert {k: v.action for k, v in audit.items()} == {"U": "update", "N": "create"}
    assert '"city":null' in audit["U"].before_state and audit["N"].before_state is None
    det = {r.entity: r for r in changes.change_detection(spark, src, cut).collect()}
    assert det["customers"].changed and not det["suppliers"].changed
    assert (det["customers"].previous_rows, det["customers"].current_rows) == (2, 4)
    shuffled = sources(spark, customer_snapshots=list(reversed(snaps)))
    assert changes.change_detection(spark, shuffled, cut).where("entity = 'customers'").first().current_checksum == det["customers"].current_checksum


def test_merge_batches_equals_sequential_application(spark):
    mk = lambda rid, q, run, up: {"row_id": rid, "quantity": q, "etl_run_id": run, "updated_at": up, "etl_loaded_at": T0}
    snaps = [mk(1, 1, None, T0), mk(1, 2, "run-a", None), mk(2, 5, "run-b", T0), mk(2, 6, "run-a", T0 + dt.timedelta(1)),
             mk(3, 7, "run-a", T0), mk(3, 8, "run-a", T0 + dt.timedelta(1))]
    got = {r.row_id: (r.quantity, r.applied_run_id) for r in changes.merge_order_line_batches(spark, sources(spark, order_line_snapshots=snaps)).collect()}
    assert got == {1: (2, "run-a"), 2: (5, "run-b"), 3: (8, "run-a")}


def test_refresh_is_idempotent(spark, data_root):
    target = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    src = f"{data_root}/sf0.001"
    first = {r.table_name: r.row_count for r in refresh.warehouse_refresh(spark, src, target).collect()}
    skipped = refresh.warehouse_refresh(spark, src, target).collect()
    assert len(skipped) == 1 and "skipped" in skipped[0].status
    forced = {r.table_name: r.row_count for r in refresh.warehouse_refresh(spark, src, target, force=True).collect()}
    assert first == forced


def test_second_load_inserts_new_keys_only_and_upserts_facts(spark):
    from salesmart.operators.versioned import VersionedTable
    d = dt.date(2024, 3, 1)
    cust = [{"customer_id": "C1", "customer_name": "Ann", "segment": "Consumer", "updated_at": T0, "etl_loaded_at": T0}]
    orders = [{"order_id": "O1", "customer_id": "C1", "order_date": d, "etl_loaded_at": T0}]
    lines = [{"row_id": 1, "order_id": "O1", "quantity": 1, "etl_loaded_at": T0}]
    target = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    refresh.warehouse_refresh(spark, sources(spark, customer_snapshots=cust, order_snapshots=orders, order_line_snapshots=lines), target)
    later = T0 + dt.timedelta(days=5)
    cust2 = cust + [{"customer_id": "C1", "customer_name": "Ann B", "segment": "Corporate", "updated_at": later, "etl_loaded_at": later},
                    {"customer_id": "C2", "customer_name": "Bob", "updated_at": later, "etl_loaded_at": later}]
    lines2 = lines + [{"row_id": 1, "order_id": "O1", "quantity": 3, "updated_at": later, "etl_loaded_at": later}]
    refresh.warehouse_refresh(spark, sources(spark, customer_snapshots=cust2, order_snapshots=orders, order_line_snapshots=lines2), target)
    dim = {r.customer_id: r for r in VersionedTable(spark, f"{target}/dwh/dim_customer").read().collect()}
    assert set(dim) == {"C1", "C2"}
    assert dim["C1"].customer_name == "Ann" and dim["C1"].segment == "Consumer"
    fact = VersionedTable(spark, f"{target}/dwh/fact_sales_order_line").read().collect()
    assert [(r.row_id, r.quantity, r.customer_key) for r in fact] == [(1, 3, dim["C1"].customer_key)]
