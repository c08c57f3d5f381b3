"""Carts, payments and basket posting against small sequential models."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from dispensary.operators import till
from dispensary.sources.tables import SCHEMAS, read_table
from tests.conftest import sf_dir
from tests.frames import plan_of


def _products(spark, rows):
    data = [{"product_id": p, "sku": sku, "name": f"P{p}", "category": "c", "unit_price": decimal.Decimal(price),
             "quantity": q, "reorder_point": 10, "expiration_date": None, "created_at": None}
            for p, sku, q, price in rows]
    return spark.createDataFrame(data, SCHEMAS["products"])


def _event(eid, basket, seq, action, code=None, qty=None, mode=None, tendered=None, ref=None, minute=0):
    at = dt.datetime(2024, 1, 1, 10, 0) + dt.timedelta(minutes=minute, seconds=seq)
    return {"event_id": eid, "basket_id": basket, "seq": seq, "event_at": at, "received_at": at, "cashier_id": 2,
            "action": action, "code": code, "quantity": qty, "pay_mode": mode,
            "tendered": None if tendered is None else decimal.Decimal(tendered), "reference_no": ref}


def test_scans_are_capped_at_stock_and_codes_match_loosely(spark):
    products = _products(spark, [(1, "AB-1", 2, "5")])
    events = spark.createDataFrame(
        [_event(i, 1, i, "scan", " ab-1 ") for i in range(1, 4)] + [_event(9, 1, 9, "scan", "nope")],
        SCHEMAS["till_events"],
    )
    cart = till.build_carts(events, products).collect()
    assert [(r.product_id, r.quantity) for r in cart] == [(1, 2)]
    assert [(r.basket_id, r.code) for r in till.unknown_codes(events, products).collect()] == [(1, "nope")]


def test_set_and_delete(spark):
    products = _products(spark, [(1, "A", 10, "2"), (2, "B", 10, "3")])
    events = spark.createDataFrame([
        _event(1, 1, 1, "set", "A", 5),        # not in the cart yet: ignored
        _event(2, 1, 2, "scan", "A"),
        _event(3, 1, 3, "set", "A", 50),       # clamped to stock
        _event(4, 1, 4, "scan", "B"),
        _event(5, 1, 5, "delete", "B"),
        _event(6, 1, 6, "scan", "A"),           # capped at stock
        _event(6, 1, 6, "scan", "A"),           # a redelivered copy counts once
    ], SCHEMAS["till_events"])
    cart = {r.product_id: r.quantity for r in till.build_carts(events, products).collect()}
    assert cart == {1: 10}


def test_payments(spark):
    products = _products(spark, [(1, "A", 10, "35")])
    events = spark.createDataFrame([
        _event(1, 1, 1, "scan", "A"), _event(2, 1, 2, "scan", "A"), _event(3, 1, 3, "pay", mode="Cash", tendered="100"),
        _event(4, 2, 1, "scan", "A"), _event(5, 2, 2, "scan", "A"), _event(6, 2, 3, "pay", mode="Cash", tendered="50"),
        _event(7, 3, 1, "scan", "A"), _event(8, 3, 2, "scan", "A"), _event(9, 3, 3, "pay", mode="Maya", ref="  "),
    ], SCHEMAS["till_events"])
    got = {r.basket_id: (float(r.total), float(r.change), r.reference)
           for r in till.settle_payments(events, products).collect()}
    assert got == {1: (70.0, 30.0, "-"), 2: (70.0, 0.0, "-"), 3: (70.0, 0.0, "Pending")}


def test_all_or_nothing_baskets(spark):
    products = _products(spark, [(1, "A", 5, "1"), (2, "B", 1, "1")])
    rows, eid = [], 0
    for basket, lines in enumerate([{"A": 3, "B": 2}, {"A": 4}, {"A": 2, "B": 1}, {"B": 1}], start=1):
        seq = 0
        for code, n in lines.items():
            seq += 1
            eid += 1
            rows.append(_event(eid, basket, seq, "scan", code, minute=basket))
            seq += 1
            eid += 1
            rows.append(_event(eid, basket, seq, "set", code, n, minute=basket))
        eid += 1
        rows.append(_event(eid, basket, seq + 1, "pay", mode="Cash", tendered="100", minute=basket))
    events = spark.createDataFrame(rows, SCHEMAS["till_events"])
    got = {r.basket_id: r.accepted for r in till.post_sales(events, products).collect()}
    # The cart caps B at its stock of 1, so basket 1 asks for A 3 and B 1.
    carts = {(r.basket_id, r.product_id): r.quantity for r in till.build_carts(events, products).collect()}
    assert carts[(1, 2)] == 1
    assert got == _sequential(carts, {1: 5, 2: 1}, [1, 2, 3, 4])


def _sequential(carts, stock, order):
    stock = dict(stock)
    out = {}
    for b in order:
        lines = {p: q for (bb, p), q in carts.items() if bb == b}
        ok = bool(lines) and all(q <= stock[p] for p, q in lines.items())
        if ok:
            for p, q in lines.items():
                stock[p] -= q
        out[b] = ok
    return out


@pytest.mark.parametrize("scale, one_task", [("sf0.01", 0), ("odd", 0), ("sf0.01", 100_000)])
def test_posting_matches_sequential_model(spark, scale, one_task, monkeypatch):
    """With a bound of no lines for one task, rounds decide every basket."""
    monkeypatch.setattr(till, "_ONE_TASK_LINES", one_task)
    root = sf_dir(scale)
    events, products = read_table(spark, root, "till_events"), read_table(spark, root, "products")
    carts = {(r.basket_id, r.product_id): (r.quantity, r.line_total)
             for r in till.build_carts(events, products).collect()}
    pays = till.pay_events(events).select("basket_id", "event_at").collect()
    order = [r.basket_id for r in sorted(pays, key=lambda r: (r.event_at, r.basket_id))]
    stock = {r.product_id: r.quantity for r in products.collect()}
    remaining = dict(stock)
    expected = {}
    for b in order:
        lines = {p: v for (bb, p), v in carts.items() if bb == b}
        total = sum((v[1] for v in lines.values()), decimal.Decimal(0))
        if any(q > remaining[p] for p, (q, _) in lines.items()):
            expected[b] = "short_stock"
        elif total <= 0:
            expected[b] = "no_items"
        else:
            expected[b] = None
            for p, (q, _) in lines.items():
                remaining[p] -= q
    got = {r.basket_id: r.reason for r in till.post_sales(events, products).collect()}
    assert got == expected


def test_carts_are_built_once(spark):
    events, products = (read_table(spark, sf_dir("sf0.001"), name) for name in ("till_events", "products"))
    for frame in till._basket_lines(events, products):
        assert "Aggregate" not in plan_of(frame)
