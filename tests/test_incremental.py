import datetime as dt
from decimal import Decimal

import pytest

from helpers import T0, sources
from salesmart.plans import incremental, order_changes
from salesmart.plans.warehouse import Warehouse

DAY = dt.timedelta(days=1)


def order(number, date, loaded=T0, **other):
    return {"order_id": f"O{number}", "customer_id": "C1", "order_date": date, "current_status": "Draft", "updated_at": loaded, "etl_loaded_at": loaded} | other


def line(row_id, number, sales, loaded=T0, **other):
    return {"row_id": row_id, "order_id": f"O{number}", "product_id": "P1", "sales": None if sales is None else Decimal(sales), "updated_at": loaded, "etl_loaded_at": loaded} | other


JAN, FEB, MAR = dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5)
CUSTOMER = {"customer_id": "C1", "updated_at": T0, "etl_loaded_at": T0}
ORDERS = [order(1, JAN), order(2, FEB), order(3, MAR), order(4, None)]
LINES = [line(10, 1, 5), line(11, 1, 6), line(20, 2, 7), line(30, 3, 8), line(40, 4, 9)]


def state(spark, orders=(), lines=(), products=()):
    """The first rows and some that landed later."""
    return Warehouse(spark, sources(spark, customer_snapshots=[CUSTOMER], order_snapshots=[*ORDERS, *orders],
                                    order_line_snapshots=[*LINES, *lines], product_snapshots=list(products)), "2024-06-01", materialize=False)


def stored(table):
    return {(r.order_id, r.row_id): (r.order_date, float(r.sales_amount), r.product_id, r.etl_run_id) for r in table.read().collect()}


@pytest.fixture()
def loaded(spark, tmp_path):
    table = incremental.SalesTable(spark, str(tmp_path / "sales"))
    incremental.load_changes(state(spark), table, "first")
    return table


def test_only_months_with_changes_get_new_folders(spark, loaded):
    before, lines = loaded.folders(), stored(loaded)
    assert set(before) == {"202401", "202402", "202403", "none"} and len(lines) == 5
    # order 1 moves from January to March, order 2 gains a line, order 5 is new in April
    later = state(spark, [order(1, MAR, T0 + DAY), order(5, dt.date(2024, 4, 1), T0 + DAY)], [line(21, 2, 1, T0 + DAY), line(50, 5, 2, T0 + DAY)])
    actions = {(r.order_id, r.row_id): r.action for r in incremental.load_changes(later, loaded, "second").collect()}
    assert actions == {("O1", 10): "update", ("O1", 11): "update", ("O2", 20): "unchanged", ("O2", 21): "insert", ("O5", 50): "insert"}
    after = loaded.folders()
    assert set(after) == {"202402", "202403", "202404", "none"} and after["none"] == before["none"] and after["202403"] != before["202403"]
    assert stored(loaded) == lines | {
        ("O1", 10): (MAR, 5, None, "second"), ("O1", 11): (MAR, 6, None, "second"), ("O2", 21): (FEB, 1, None, "second"), ("O5", 50): (dt.date(2024, 4, 1), 2, None, "second")}
    assert incremental.load_changes(later, loaded, "third").count() == 0 and loaded.folders() == after


def test_lines_of_rejected_orders_stay_and_new_products_are_filled_in(spark, loaded):
    rejected = order(2, FEB, T0 + DAY, ship_date=JAN)
    later = state(spark, [rejected], products=[{"product_id": "P1", "updated_at": T0, "etl_loaded_at": T0 + DAY}])
    actions = {(r.order_id, r.row_id): r.action for r in incremental.load_changes(later, loaded, "second").collect()}
    assert actions.pop(("O2", 20)) == "keep" and set(actions.values()) == {"update"} and len(actions) == 4
    assert {k: v[2] for k, v in stored(loaded).items()} == {k: None if k == ("O2", 20) else "P1" for k in stored(loaded)}


@pytest.mark.parametrize("stop_at", ["months", "known"])
def test_a_stopped_load_is_run_again(spark, loaded, monkeypatch, stop_at):
    later, before = state(spark, [order(1, MAR, T0 + DAY)]), stored(loaded)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(getattr(loaded, stop_at), "write", stop)
        with pytest.raises(OSError):
            incremental.load_changes(later, loaded, "second")
    if stop_at == "months":
        assert stored(loaded) == before
    incremental.load_changes(later, loaded, "second")
    assert stored(loaded) == before | {("O1", 10): (MAR, 5, None, "second"), ("O1", 11): (MAR, 6, None, "second")}


def test_one_changed_order_changes_one_range(spark):
    old, new = (order_changes.order_digests(w) for w in (state(spark), state(spark, lines=[line(30, 3, None, T0 + DAY, cost=Decimal(8))])))
    ranges = order_changes.changed_ranges(order_changes.range_sums(old), order_changes.range_sums(new))
    assert len(ranges) == 1
    assert [tuple(r) for r in order_changes.differing_orders(old, new, ranges).collect()] == [("O3", "changed", False, True, False)]
    assert order_changes.differing_orders(old, old, []).count() == 0
