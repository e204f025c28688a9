import datetime as dt
import json
from decimal import Decimal

from helpers import T0, sources
from salesmart.plans import analytics, dashboards, narrative
from salesmart.plans.warehouse import Warehouse

STAMPS = {"updated_at": T0, "etl_loaded_at": T0}


def test_panels_of_the_tactical_and_operational_pages(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 20)]
    tables = sources(
        spark, customer_snapshots=[{"customer_id": "C1", "customer_name": "Ann", "segment": "Consumer"} | STAMPS],
        product_snapshots=[{"product_id": f"P{i}", "product_name": f"Pen {i}", "category": "Office", "stock_quantity": q} | STAMPS for i, q in enumerate((3, 9, 10))],
        order_snapshots=[{"order_id": f"O{i}", "customer_id": "C1", "order_date": d, "current_status": "Draft", "ship_mode": "Fast", "region": "West"} | STAMPS for i, d in enumerate(days)],
        order_line_snapshots=[{"row_id": i, "order_id": f"O{i % 3}", "product_id": "P0", "quantity": 1, "sales": Decimal(10 + i), "profit": Decimal(1)} | STAMPS for i in range(4)],
        status_history=[{"id": 1, "order_id": "O0", "status": "Draft", "status_date": T0, "created_at": T0, "etl_loaded_at": T0}])
    wh = Warehouse(spark, tables, "2024-06-01", materialize=False)

    page = {r.panel: json.loads(r.payload) for r in dashboards.tactical_dashboard(spark, wh).collect()}
    assert sorted((d["full_date"], d["revenue"], d["orders"]) for d in page["daily_sales"]) == [("2024-01-01", 23, 1), ("2024-03-01", 11, 1), ("2024-03-20", 12, 1)]
    assert {k: page[k][0]["revenue"] for k in ("period_30", "period_90", "period_all")} == {"period_30": 23, "period_90": 46, "period_all": 46}

    page = {r.panel: json.loads(r.payload) for r in dashboards.operational_dashboard(spark, wh).collect()}
    assert [(o["order_id"], o["total"]) for o in sorted(page["recent_orders"], key=lambda o: o["rank"])] == [("O2", 12), ("O1", 11), ("O0", 23)]
    assert page["counters"] == [{"orders_listed": 3, "low_stock_products": 2, "transition_kinds": 1, "active_regions": 1}]


def test_the_report_is_published_as_one_file(spark, tmp_path):
    tables = sources(
        spark, order_snapshots=[{"order_id": "O1", "order_date": dt.date(2024, 3, 1)} | STAMPS],
        order_line_snapshots=[{"row_id": 1, "order_id": "O1", "sales": Decimal(200), "profit": Decimal(50)} | STAMPS])
    wh = Warehouse(spark, tables, "2024-06-01", materialize=False)
    row = narrative.report(spark, wh, dt.datetime(2024, 6, 1, 7, 30), folder=str(tmp_path)).collect()[0]
    assert row.file_name == "report_20240601_073000.json"
    assert [f.name for f in tmp_path.iterdir() if not f.name.startswith(".")] == [row.file_name]
    published = json.loads((tmp_path / row.file_name).read_text("utf-8"))
    assert published == json.loads(row.document) and set(published) == {"kpis", "insights", "recommendations", "story"}
    assert (published["kpis"]["revenue"], published["kpis"]["margin_pct"]) == (200, 25)


def test_recent_orders_reach_back_as_far_as_needed(spark):
    # made-up orders, one every 100 days, so that the newest 30 days hold a single one
    days = {f"O{i}": dt.date(2024, 12, 1) - dt.timedelta(days=100 * i) for i in range(6)}
    place = {"country": "C", "region": "R", "state": "S", "city": "T", "postal_code": "1"}
    orders = [{"order_id": o, "order_date": day, "customer_id": "C1", "current_status": "Draft", "ship_mode": "Air"} | place | STAMPS for o, day in days.items()]
    lines = [{"row_id": i, "order_id": o, "sales": Decimal(i), "etl_loaded_at": T0} for i, o in enumerate(days)]
    tables = sources(spark, order_snapshots=orders, order_line_snapshots=lines, customer_snapshots=[{"customer_id": "C1", "customer_name": "Ann"} | STAMPS])
    for k in (1, 3, 9):
        found = analytics.recent_orders(spark, tables, k=k).collect()
        assert [(r.order_id, r.total) for r in sorted(found)] == [(f"O{i}", float(i)) for i in range(min(k, 6))]
