import datetime as dt
from decimal import Decimal as D

from helpers import T0, sources
from salesmart.plans import erp, validation


def test_line_rules_tolerance_and_nulls(spark):
    base = {"order_id": "O", "product_id": "P", "etl_loaded_at": T0}
    rows = [
        dict(base, row_id=1, quantity=2, discount=D("0"), unit_price=D("10"), sales=D("20.05"), cost=D("5"), profit=D("10.05")),
        dict(base, row_id=2, quantity=2, discount=D("0"), unit_price=D("10"), sales=D("20.06"), cost=D("5"), profit=D("10.00")),
        dict(base, row_id=3, quantity=0, discount=D("1.2"), unit_price=D("-1"), sales=D("-1"), cost=D("-1"), profit=None),
        dict(base, row_id=4, quantity=None, discount=None, unit_price=None, sales=None, cost=None, profit=None),
        dict(base, row_id=5, quantity=1, discount=None, unit_price=D("10"), sales=D("10"), cost=D("4"), profit=D("6")),
    ]
    src = sources(spark, order_line_snapshots=rows)
    got = {(r.row_id, r.rule) for r in validation.validate_order_lines(spark, src).collect()}
    assert got == {(2, "SALES_MISMATCH"), (2, "PROFIT_MISMATCH"), (3, "QUANTITY"), (3, "DISCOUNT"),
                   (3, "UNIT_PRICE"), (3, "COST"), (3, "SALES"), (4, "QUANTITY")}
    checks = {r.row_id: r.failed for r in validation.line_check_constraints(spark, src).collect()}
    assert checks == {3: ["quantity", "discount", "sales", "unit_price", "cost"]}


def test_status_paths(spark):
    t = lambda h: T0 + dt.timedelta(hours=h)
    rows = [
        # legal path
        {"id": 1, "order_id": "A", "status": "Draft", "status_date": t(1)},
        {"id": 2, "order_id": "A", "status": "Submitted", "status_date": t(2)},
        # skipped step, then a move after Closed
        {"id": 3, "order_id": "B", "status": "Draft", "status_date": t(1)},
        {"id": 4, "order_id": "B", "status": "Approved", "status_date": t(2)},
        {"id": 5, "order_id": "C", "status": "Closed", "status_date": t(1)},
        {"id": 6, "order_id": "C", "status": "Draft", "status_date": t(2)},
        # unknown and lower-case codes
        {"id": 7, "order_id": "D", "status": "Draft", "status_date": t(1)},
        {"id": 8, "order_id": "D", "status": "submitted", "status_date": t(2)},
        {"id": 9, "order_id": "D", "status": "Submitted", "status_date": t(3)},
        {"id": 10, "order_id": "E", "status": None, "status_date": t(1)},
    ]
    rows = [dict(r, etl_loaded_at=T0) for r in rows]
    got = {r.id: (r.previous_status, r.rule) for r in validation.invalid_transitions(spark, sources(spark, status_history=rows)).collect()}
    assert got == {4: ("Draft", "INVALID_TRANSITION"), 5: (None, "INVALID_TRANSITION"), 6: ("Closed", "INVALID_TRANSITION"),
                   8: ("Draft", "INVALID_STATUS"), 9: ("submitted", "INVALID_TRANSITION"), 10: (None, "INVALID_STATUS")}


def test_closed_periods_inclusive_bounds(spark):
    periods = [{"period_code": "202401", "start_date": dt.date(2024, 1, 1), "end_date": dt.date(2024, 1, 31), "status": "closed"},
               {"period_code": "202402", "start_date": dt.date(2024, 2, 1), "end_date": dt.date(2024, 2, 29), "status": "open"},
               {"period_code": "Q1", "start_date": dt.date(2024, 1, 15), "end_date": dt.date(2024, 3, 31), "status": "closed"}]
    orders = [{"order_id": o, "order_date": d, "etl_loaded_at": T0} for o, d in
              [("first", dt.date(2024, 1, 1)), ("last", dt.date(2024, 1, 31)), ("feb", dt.date(2024, 2, 10)),
               ("before", dt.date(2023, 12, 31)), ("none", None)]]
    got = {(r.order_id, r.period_code) for r in validation.closed_period_orders(
        spark, sources(spark, fiscal_periods=periods, order_snapshots=orders)).collect()}
    assert got == {("first", "202401"), ("last", "202401"), ("last", "Q1"), ("feb", "Q1")}


def test_names_duplicates_and_resolution(spark):
    custs = [{"customer_id": i, "customer_name": n, "email": e, "etl_loaded_at": T0} for i, n, e in
             [("C1", "Ann", "a@x.io"), ("C2", "ANN", "A@X.IO"), ("C3", "Bob", None), ("C4", "bob", None), ("C5", None, None)]]
    prods = [{"product_id": i, "product_name": n, "supplier_id": "S", "etl_loaded_at": T0} for i, n in
             [("P1", "Desk"), ("P2", "desk"), ("P3", "Lamp")]]
    feed = [{"line_no": 1, "product_name": " DESK "}, {"line_no": 2, "product_name": "lamp"},
            {"line_no": 3, "product_name": "Chair"}, {"line_no": 4, "product_name": "  "}]
    src = sources(spark, customer_snapshots=custs, product_snapshots=prods, stock_feed=feed)
    dups = {(r.entity, r.entity_id, r.group_size) for r in validation.duplicate_entities(spark, src).collect()}
    assert dups == {("customer", "C1", 2), ("customer", "C2", 2), ("customer", "C3", 2), ("customer", "C4", 2),
                    ("product", "P1", 2), ("product", "P2", 2)}
    res = {r.line_no: (r.status, r.resolved_id, r.match_count) for r in validation.resolve_product_names(spark, src).collect()}
    assert res == {1: ("AMBIGUOUS", None, 2), 2: ("RESOLVED", "P3", 1), 3: ("NOT_FOUND", None, 0)}


def test_order_list_pages_and_keeps_childless_orders(spark):
    orders = [{"order_id": f"O{i}", "order_date": dt.date(2024, 1, i) if i < 4 else None, "etl_loaded_at": T0} for i in range(1, 6)]
    lines = [{"row_id": 1, "order_id": "O1", "sales": D("2.5"), "profit": D("1"), "etl_loaded_at": T0},
             {"row_id": 2, "order_id": "O1", "sales": D("1"), "profit": None, "etl_loaded_at": T0}]
    src = sources(spark, order_snapshots=orders, order_line_snapshots=lines)
    full = erp.order_list(spark, src).orderBy("position").collect()
    assert [r.order_id for r in full] == ["O3", "O2", "O1", "O5", "O4"]
    o1 = [r for r in full if r.order_id == "O1"][0]
    assert (o1.line_count, o1.total_sales, o1.total_profit) == (2, D("3.5"), D("1"))
    page = erp.order_list(spark, src, offset=1, limit=2).orderBy("position").collect()
    assert [(r.position, r.order_id) for r in page] == [(2, "O2"), (3, "O1")]


def test_assign_ids_continue_suffix(spark):
    rows = [{"customer_id": "CU-00000041", "etl_loaded_at": T0},
            {"customer_id": None, "customer_name": "b", "created_at": T0, "etl_loaded_at": T0},
            {"customer_id": None, "customer_name": "a", "created_at": T0, "etl_loaded_at": T0},
            {"customer_id": None, "customer_name": "a", "created_at": T0, "etl_loaded_at": T0}]
    got = [(r.new_customer_id, r.customer_name) for r in erp.assign_customer_ids(spark, sources(spark, customer_snapshots=rows)).orderBy("new_customer_id").collect()]
    assert got == [("CU-00042", "a"), ("CU-00043", "b")]


def test_seed_periods_idempotent(spark):
    periods = [{"period_code": "202412", "start_date": dt.date(2024, 12, 1), "end_date": dt.date(2024, 12, 31), "status": "open"}]
    src = sources(spark, fiscal_periods=periods)
    once = sorted(tuple(r) for r in erp.seed_accounting_periods(spark, src, as_of="2025-01-01").collect())
    assert [(r[0], r[3]) for r in once] == [("202412", "closed"), ("202501", "open")]
    again = sources(spark)
    again["fiscal_periods"] = erp.seed_accounting_periods(spark, src, as_of="2025-01-01")
    assert sorted(tuple(r) for r in erp.seed_accounting_periods(spark, again, as_of="2025-01-01").collect()) == once
