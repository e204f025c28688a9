import csv
import datetime as dt
import io
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from helpers import T0, sources, table
from salesmart.plans import erp, imports
from salesmart.sources import feeds, sinks


def test_supplier_feed_last_line_wins_and_types(spark):
    feed = [{"line_no": 1, "supplier_id": " S1 ", "supplier_name": " Old ", "rating": "4,5", "lead_time_days": "12.9", "active": "yes"},
            {"line_no": 5, "supplier_id": "S1", "supplier_name": " New ", "rating": "4.456", "lead_time_days": "-3.9", "active": "TRUE"},
            {"line_no": 3, "supplier_id": "  ", "supplier_name": "no id"},
            {"line_no": 4, "supplier_id": "S2", "rating": "n/a", "lead_time_days": "abc", "active": ""}]
    got = {r.supplier_id: r for r in imports.import_supplier_feed(spark, sources(spark, supplier_feed=feed)).collect()}
    assert set(got) == {"S1", "S2"}
    assert (got["S1"].supplier_name, got["S1"].rating, got["S1"].lead_time_days, got["S1"].active) == ("New", D("4.46"), -3, True)
    assert (got["S2"].rating, got["S2"].lead_time_days, got["S2"].active) == (None, None, None)
    assert feeds.count_dropped_ids(table(spark, "supplier_feed", feed), "supplier_id").first()[0] == 1


def test_transaction_feed_split(spark):
    base = {"order_id": "IM-1", "customer_id": "C", "ship_mode": "standard class"}
    feed = [dict(base, line_no=1, row_id="10", order_date="3/2/2017", ship_date="45/3/2022", postal_code="02134", quantity="3.9"),
            dict(base, line_no=2, row_id="11", order_date="4/2/2017", ship_date="", postal_code="71720.0", quantity="abc"),
            dict(base, line_no=3, row_id="10", order_date="5/2/2017", ship_date="2017-02-06", postal_code="K2P 4R7", quantity=" 2 "),
            dict(base, line_no=4, row_id="x", order_id=None)]
    src = sources(spark, transaction_feed=feed)
    o = imports.import_transaction_orders(spark, src).collect()
    assert [(r.order_id, r.order_date, r.ship_date, r.postal_code, r.ship_mode) for r in o] == [
        ("IM-1", dt.date(2017, 2, 5), None, "K2P 4R7", "standard class")]
    lines = {r.row_id: r.quantity for r in imports.import_transaction_lines(spark, src).collect()}
    assert lines == {10: 2, 11: None}


def test_overlay_and_patch(spark):
    prods = [{"product_id": "A", "product_name": "a", "unit_price": D("2"), "stock_quantity": 5, "warehouse_location": "W1", "etl_loaded_at": T0},
             {"product_id": "AB", "product_name": "ab", "unit_price": D("3"), "stock_quantity": 6, "warehouse_location": "W2", "etl_loaded_at": T0}]
    feed = [{"line_no": 1, "product_id": "AB", "product_name": "AB!", "stock_quantity": "n/a", "warehouse_location": ""},
            {"line_no": 2, "product_id": "B", "product_name": "b", "stock_quantity": "7.8", "last_restock_date": "2024-02-03"}]
    src = sources(spark, product_snapshots=prods, stock_feed=feed)
    ov = {r.product_id: r for r in imports.overlay_stock_feed(spark, src).collect()}
    assert (ov["AB"].product_name, ov["AB"].stock_quantity, ov["AB"].warehouse_location, ov["AB"].unit_price) == ("AB!", None, None, D("3"))
    assert (ov["B"].stock_quantity, ov["B"].unit_price, ov["B"].last_restock_date) == (7, None, dt.date(2024, 2, 3))
    assert ov["A"].stock_quantity == 5
    pa = {r.product_id: r for r in imports.patch_stock_feed(spark, src, as_of="2025-01-01").collect()}
    assert set(pa) == {"A", "AB"}
    assert (pa["AB"].product_name, pa["AB"].stock_quantity, pa["AB"].warehouse_location) == ("AB!", 6, "W2")
    assert pa["AB"].updated_at == dt.datetime(2025, 1, 1) and pa["A"].updated_at is None


def test_documents_flatten(spark):
    def doc(doc_id, fetched, oid, lines, hist):
        return {"doc_id": doc_id, "fetched_at": fetched, "order": {"order_id": oid, "current_status": "Draft"},
                "lines": lines, "status_history": hist}
    line = lambda r: {"row_id": r, "product_id": "P", "quantity": 1}
    st = lambda s: {"status": s, "status_date": T0, "updated_by": None}
    docs = [doc(1, T0, "W1", [line(1)], [st("Draft")]), doc(2, T0 + dt.timedelta(1), "W1", [line(1), line(2)], [st("Draft"), st("Submitted"), st("Approved")]),
            doc(3, T0, "W2", [], []), doc(4, T0, None, [line(9)], [])]
    src = sources(spark, order_documents=docs)
    assert sorted(r.order_id for r in imports.flatten_document_orders(spark, src).collect()) == ["W1", "W2"]
    assert [(r.order_id, r.line_position, r.row_id) for r in imports.flatten_document_lines(spark, src).orderBy("line_position").collect()] == [
        ("W1", 1, 1), ("W1", 2, 2)]
    h = imports.flatten_document_history(spark, src).collect()
    assert sorted(r.position for r in h) == [1, 2, 3] and len({r.history_id for r in h}) == 3
    again = imports.flatten_document_history(spark, sources(spark, order_documents=list(reversed(docs)))).collect()
    assert {(r.position, r.history_id) for r in h} == {(r.position, r.history_id) for r in again}


def test_audit_csv_round_trip(spark):
    # made-up audit rows for the test, including a quote, a comma and a line break
    rows = [{"audit_id": 1, "entity_type": "order", "entity_id": "O,1", "action": "update", "before_state": '{"a": "x\\"y"}',
             "after_state": None, "actor_user_id": None, "actor_username": "ann\nb", "created_at": dt.datetime(2024, 1, 2, 3, 4, 5, 6)}]
    lines = erp.export_audit_csv(spark, sources(spark, audit_trail=rows)).collect()
    parsed = next(csv.reader(io.StringIO(lines[0].csv_line)))
    assert parsed == ["1", "2024-01-02 03:04:05.000006", "order", "O,1", "update", "", "ann\nb", "", "", '{"a": "x\\"y"}', ""]
    assert "\"update\",,\"ann" in lines[0].csv_line


def test_csv_feed_reader_and_writer_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # made-up supplier lines with a quoted comma and doubled quotes
    df = spark.createDataFrame([("S1", 'Acme, "The" Co', "4.5")], "supplier_id string, supplier_name string, rating string")
    sinks.write_csv(df, f"{folder}/out", single_file=True)
    back = feeds.read_csv_feed(spark, f"{folder}/out", ["supplier_id", "supplier_name", "rating"]).collect()
    assert [(r.supplier_id, r.supplier_name, r.rating) for r in back] == [("S1", 'Acme, "The" Co', "4.5")]


def test_other_feed_parsers(spark):
    cust = spark.createDataFrame([(1, "C1", " Ann ", "42.9", "2024-01-05", "1,5", "12.345"), (2, "C1", "Ann B", "x", "5/1/2024", "10", "3")],
                                 "line_no long, customer_id string, customer_name string, age string, registration_date string, total_sales string, total_orders string")
    for c in feeds.CUSTOMER_FEED_COLUMNS:
        if c not in cust.columns:
            cust = cust.withColumn(c, F.lit(None).cast("string"))
    c = feeds.parse_customers(cust).collect()
    assert [(r.customer_name, r.age, r.registration_date, r.total_sales, r.total_orders) for r in c] == [("Ann B", None, None, D("10.00"), 3)]
    st = spark.createDataFrame([(1, "O1", "Shipped", "2024-01-02 10:00:00", "a"), (2, "O1", "Shipped", "2024-01-02 10:00:00", "b"),
                                (3, "O1", "Draft", "", "c"), (4, "", "Draft", "2024-01-01", "d")],
                               "line_no long, order_id string, status string, status_date string, updated_by string")
    lines = feeds.parse_order_status(st)
    assert sorted((r.line_no, str(r.status_date)) for r in lines.collect()) == [
        (1, "2024-01-02 10:00:00"), (2, "2024-01-02 10:00:00"), (3, "None"), (4, "2024-01-01 00:00:00")]
    got = [(r.status, r.updated_by, r.is_current) for r in feeds.status_steps(lines.where("order_id is not null and status_date is not null")).collect()]
    assert got == [("Shipped", "b", True)]
