"""Hand-built commerce events with known answers: window bounds, ties, null keys,
cancelled orders, redelivered copies and a stray upper-case status."""

import datetime as dt

import pytest

from eventide.operators import commerce as C
from eventide.schemas import SHOP_CART, SHOP_ORDERS, SHOP_VIEWS

PRODUCTS = {
    "p001": ("Laptop Pro 15", "Electronics", 1299.99),
    "p005": ("Yoga Mat", "Sports", 34.99),
    "p006": ("Coffee Maker", "Home", 59.99),
    "p008": ("Python Cookbook", "Books", 39.99),
}


def t(hh, mm, ss=0):
    return dt.datetime(2024, 1, 1, hh, mm, ss)


def order(oid, user, pid, qty, status, when):
    name, cat, price = PRODUCTS[pid]
    return (oid, user, pid, name, cat, qty, round(price * qty, 2), status, when)


ORDERS = [
    order("o1", "u1", "p001", 1, "placed", t(10, 0)),
    order("o2", "u2", "p005", 2, "placed", t(10, 0, 59)),
    order("o2", "u2", "p005", 2, "placed", t(10, 0, 59)),  # redelivered copy
    order("o3", "u1", "p005", 1, "placed", t(10, 1)),
    order("o4", "u3", "p006", 1, "cancelled", t(10, 2)),
    order("o5", "u2", "p008", 1, "placed", t(10, 10)),
    order("o6", "u4", "p008", 1, "placed", t(10, 10, 1)),
    order("o7", "u1", "p001", 1, "placed", t(11, 0)),
    order("o8", "u5", "p006", 1, "PLACED", t(10, 30)),  # not exactly 'placed'
]

CART = [
    ("c1", "u1", "p001", "Laptop Pro 15", "add", 1, t(10, 0)),
    ("c2", "u2", "p008", "Python Cookbook", "add", 2, t(10, 0)),
    ("c3", "u4", "p008", "Python Cookbook", "add", 1, t(10, 0)),
    ("c4", "u3", "p006", "Coffee Maker", "add", 1, t(10, 1)),
    ("c5", "u2", "p008", "Python Cookbook", "add", 1, t(10, 5)),
    ("c6", "u1", "p005", "Yoga Mat", "remove", 1, t(10, 0, 30)),
]

VIEWS = [
    ("v1", "u2", "p008", "Books", "product", t(10, 0)),
    ("v2", "u4", "p008", "Books", "product", t(10, 0)),
    ("v3", "u3", "p006", "Home", "product", t(10, 1)),
    ("v4", "u1", "p001", "Electronics", "product", t(10, 0, 1)),
    ("v5", "u1", "p001", "Electronics", "product", t(10, 20)),
    ("v6", "u5", "p005", "Sports", "search", t(10, 0, 10)),
    ("v7", None, "p005", "Sports", "product", t(10, 3)),
]


@pytest.fixture(scope="module")
def frames(spark):
    return (spark.createDataFrame(ORDERS, SHOP_ORDERS), spark.createDataFrame(CART, SHOP_CART),
            spark.createDataFrame(VIEWS, SHOP_VIEWS))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_revenue_by_category(frames):
    o, _, _ = frames
    got = rows(C.revenue_by_category(o), "window_start", "category", "num_orders", "total_revenue")
    assert got == sorted([
        (t(10, 0), "Electronics", 1, 1299.99), (t(10, 0), "Sports", 1, 69.98), (t(10, 1), "Sports", 1, 34.99),
        (t(10, 10), "Books", 2, 79.98), (t(11, 0), "Electronics", 1, 1299.99)], key=repr)


def test_cart_activity(frames):
    _, c, _ = frames
    got = rows(C.cart_activity(c), "window_start", "product_name", "added", "removed")
    assert got == sorted([
        (t(10, 0), "Laptop Pro 15", 1, 0), (t(10, 0), "Yoga Mat", 0, 1), (t(10, 0), "Coffee Maker", 1, 0),
        (t(10, 0), "Python Cookbook", 3, 0), (t(10, 5), "Python Cookbook", 1, 0)], key=repr)


def test_views_by_category(frames):
    _, _, v = frames
    got = rows(C.views_by_category(v), "window_start", "category", "view_count")
    assert got == sorted([
        (t(10, 0), "Books", 2), (t(10, 0), "Electronics", 1), (t(10, 0), "Sports", 1), (t(10, 1), "Home", 1),
        (t(10, 3), "Sports", 1), (t(10, 20), "Electronics", 1)], key=repr)


def test_lifetime_and_unique_buyers(frames):
    o, _, _ = frames
    assert rows(C.lifetime_metrics(o), "user_id", "lifetime_orders", "lifetime_spend") == [
        ("u1", 3, 2634.97), ("u2", 2, 109.97), ("u4", 1, 39.99)]
    assert rows(C.unique_buyers(o), "window_start", "unique_buyers", "total_revenue") == [
        (t(10, 0), 3, 1484.94), (t(11, 0), 1, 1299.99)]


def test_conversions_bounds_and_cancelled(frames):
    o, c, _ = frames
    got = rows(C.cart_conversions(c, o), "user_id", "product_id", "amount")
    assert got == sorted([("u1", "p001", 1299.99), ("u2", "p008", 39.99), ("u2", "p008", 39.99),
                          ("u3", "p006", 59.99)], key=repr)
    rate = {r["product_id"]: (r["adds"], r["converted_adds"]) for r in C.conversion_rate(c, o).collect()}
    assert rate == {"p001": (1, 1), "p008": (3, 2), "p006": (1, 1)}


def test_abandoned_views(frames):
    o, _, v = frames
    got = rows(C.abandoned_views(v, o), "user_id", "product_id", "category")
    assert got == sorted([("u1", "p001", "Electronics"), ("u4", "p008", "Books"), (None, "p005", "Sports")], key=repr)


def test_top_products(frames):
    o, _, _ = frames
    counts = C.product_counts(o)
    assert rows(C.top_products_overall(counts), "product_name", "category", "order_count") == [
        ("Python Cookbook", "Books", 2)] * 5
    top = C.top_products_per_window(counts)
    assert top.count() == 21
    first = [r["product_name"] for r in top.where(f"window_start = '{t(10, 0)}'").orderBy("rank").collect()]
    assert first == ["Yoga Mat", "Laptop Pro 15"]


def test_cumulative_revenue(frames):
    o, _, _ = frames
    cum = C.cumulative_revenue(o)
    assert cum.count() == 230
    sports = {r["window_end"]: r["cumulative_revenue"] for r in cum.where("category = 'Sports'").collect()}
    assert sports[t(10, 1)] == 69.98
    assert all(sports[t(10, m)] == 104.97 for m in range(2, 60)) and sports[t(11, 0)] == 104.97
    elec = {r["window_end"]: r["cumulative_revenue"] for r in cum.where("category = 'Electronics'").collect()}
    assert elec[t(11, 1)] == 1299.99 and elec[t(11, 0)] == 1299.99


def test_sessions_gap_is_inclusive(spark):
    views = spark.createDataFrame([
        ("s1", "u1", "p1", "c", "product", t(10, 0)), ("s2", "u1", "p1", "c", "home", t(10, 30)),
        ("s3", "u1", "p1", "c", "product", t(11, 0, 1)), ("s4", None, "p1", "c", "product", t(10, 0)),
    ], SHOP_VIEWS)
    got = rows(C.user_sessions(views), "user_id", "session_start", "session_end", "views", "product_views")
    assert got == [("u1", t(10, 0), t(11, 0), 2, 1), ("u1", t(11, 0, 1), t(11, 30, 1), 1, 1)]
