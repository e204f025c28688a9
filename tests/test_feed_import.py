"""The import of all feeds: rejected records pull down what refers to them, accepted ones are published together."""

import json
import tempfile

from helpers import T0, sources
from salesmart.operators.versioned import VersionedTable
from salesmart.plans import feed_import


def feeds(spark, **more):
    """Made up for the test: one good and one or two bad records of each kind."""
    line = {"order_date": "5/3/2024", "ship_date": "7/3/2024", "customer_id": "C1", "product_id": "P1", "quantity": "1", "discount": "1"}
    tables = dict(
        supplier_feed=[{"line_no": 1, "supplier_id": "S1", "supplier_name": "Good", "rating": "5", "lead_time_days": "0"},
                       {"line_no": 2, "supplier_id": "S2", "rating": "5.01", "lead_time_days": "-1"}],
        stock_feed=[{"line_no": 1, "product_id": "P1", "product_name": "Pen", "supplier_id": "S1", "stock_quantity": "0"},
                    {"line_no": 2, "product_id": "P2", "product_name": "Ink", "supplier_id": "S2", "unit_cost": "-0.01"},
                    {"line_no": 3, "product_id": "P3", "product_name": "Cap"}],
        customer_snapshots=[{"customer_id": "C1", "etl_loaded_at": T0}],
        transaction_feed=[dict(line, line_no=1, row_id="1", order_id="O1"),
                          dict(line, line_no=2, row_id="2", order_id="O2", ship_date="4/3/2024", customer_id="C9"),
                          dict(line, line_no=3, row_id="3", order_id="O1", product_id="P2", quantity="0", discount="1.1", cost="-1"),
                          dict(line, line_no=4, row_id="4", order_id=""),
                          dict(line, line_no=5, row_id="5", order_id="O3", customer_id="", ship_date="", product_id="", quantity="")])
    return sources(spark, **tables | more)


def test_each_record_names_its_broken_columns(spark):
    target = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    rows = feed_import.feed_import_run(spark, feeds(spark), target).collect()
    failed = {(r.table_name, r.record_id): r.failed for r in rows}
    assert len(rows) == len(failed) and all(r.accepted == (not r.failed) for r in rows)
    assert {k: v for k, v in failed.items() if v} == {
        ("suppliers", "S2"): ["lead_time_days", "rating", "supplier_name"], ("products", "P2"): ["supplier_id", "unit_cost"],
        ("orders", "O2"): ["customer_id", "ship_date"], ("order_lines", "2"): ["order_id"],
        ("order_lines", "3"): ["cost", "discount", "product_id", "quantity"], ("order_lines", "4"): ["order_id"]}
    assert {k[1] for k, v in failed.items() if not v} == {"S1", "P1", "P3", "O1", "O3", "1", "5"}

    tables = feed_import.published(spark, target)
    assert {n: t.count() for n, t in tables.items()} == {"suppliers": 1, "products": 2, "orders": 2, "order_lines": 2, "quarantine": 6}
    kept = {(r.table_name, r.record_id): (r.failed, json.loads(r.record)) for r in tables["quarantine"].collect()}
    assert {k: v[0] for k, v in kept.items()} == {k: v for k, v in failed.items() if v}
    assert kept["order_lines", "3"][1]["row_id"] == 3
    assert "order_id_known" not in tables["order_lines"].columns
    # a later feed updates its own records and keeps the others
    later = feeds(spark, supplier_feed=[{"line_no": 1, "supplier_id": "S3", "supplier_name": "New"}])
    feed_import.feed_import_run(spark, later, target)
    assert {r.supplier_id for r in feed_import.published(spark, target)["suppliers"].collect()} == {"S1", "S3"}


def test_single_feeds_keep_what_they_lack_and_set_rejected_rows_apart(spark, tmp_path):
    # made-up feed lines
    product = {"product_id": "P1", "product_name": "Old", "reorder_level": 7, "updated_at": T0}
    tables = sources(
        spark, product_snapshots=[product],
        product_feed=[{"line_no": 1, "product_id": "P1", "product_name": " New ", "stock_quantity": "12.5"}, {"line_no": 2, "product_id": "P2", "product_name": "Bad", "unit_price": "-1"}],
        customer_feed=[{"line_no": 1, "customer_id": "C1", "customer_name": "Ann"}, {"line_no": 2, "customer_id": "C2", "customer_name": " "}],
        transaction_feed=[{"line_no": 1, "order_id": "O1"}],
        order_status_feed=[{"line_no": i, "order_id": o, "status": s, "status_date": d} for i, (o, s, d) in enumerate([
            ("O1", "Draft", "2024-01-01"), ("O1", "Shipped", "2024-01-01"), ("O1", "Draft", "2024-01-01 00:00:00"), ("O2", "Draft", "2024-01-01"), ("O1", "Closed", "2024-02-30")])])

    def rows(name, *columns):
        return sorted(tuple(r) for r in VersionedTable(spark, f"{tmp_path}/{name}").read().select(*columns).collect())

    assert feed_import.import_product_feed(spark, tables, str(tmp_path)).count() == 2
    assert rows("products", "product_id", "product_name", "stock_quantity", "reorder_level") == [("P1", "New", 12, 7)]
    assert rows("quarantine/products", "product_id") == [("P2",)]
    feed_import.import_customer_feed(spark, tables, str(tmp_path))
    assert rows("customers", "customer_id") == [("C1",)] and rows("quarantine/customers", "customer_id") == [("C2",)]
    steps = {(r.status, r.is_current) for r in feed_import.import_status_feed(spark, tables, str(tmp_path)).collect()}
    assert steps == {("Draft", False), ("Shipped", True)} and rows("orders", "order_id", "current_status") == [("O1", "Shipped")]
    assert rows("quarantine/status_lines", "line_no") == [(3,), (4,)]
