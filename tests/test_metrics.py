"""Golden results for filters, aggregates, top-N and the conversion join on a small table."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.operators import conversions as conv
from clickflow.operators import events as ev
from clickflow.operators import metrics as m

from helpers import events_df, naive, ts

# Events made up for the tests: ties, null prices, a null category, a minute and a day boundary.
GOLDEN = [
    ("1", "100", "Tech", "page_view", 100.00, "2024-01-01T10:00:00"),
    ("2", "100", "Tech", "page_view", 100.00, "2024-01-01T10:00:05"),
    ("2", "101", "Home", "page_view", 20.00, "2024-01-01T10:00:06"),
    ("3", "102", None, "page_view", 15.00, "2024-01-01T10:00:07"),
    ("1", "100", "Tech", "add_to_cart", 100.00, "2024-01-01T10:00:08"),
    ("1", "100", "Tech", "purchase", 100.00, "2024-01-01T10:00:10"),
    ("2", "101", "Home", "purchase", 20.50, "2024-01-01T10:00:59.999999"),
    ("1", "100", "Tech", "purchase", 50.00, "2024-01-01T10:01:00"),
    ("2", "101", "Home", "purchase", None, "2024-01-01T10:01:30"),
    ("4", "100", "Tech", "signup", None, "2024-01-01T10:02:00"),
    ("3", "102", "Sports", "purchase", None, "2024-01-02T00:00:00"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return events_df(spark, GOLDEN)


def rows(df, *cols):
    return Counter(tuple(naive(r[c]) for c in cols) for r in df.collect())


def test_filters(golden):
    assert ev.filter_purchases(golden).count() == 5
    assert ev.filter_views(golden).count() == 4
    assert ev.filter_cart_events(golden).count() == 1
    dates = rows(ev.event_date(ev.filter_purchases(golden)).groupBy("fecha").count(), "fecha", "count")
    assert {(str(d), n) for (d, n) in dates} == {("2024-01-01", 4), ("2024-01-02", 1)}


def test_routing(golden):
    got = rows(ev.events_per_topic(golden), "topic", "events")
    assert got == Counter({("page_views", 4): 1, ("cart_events", 1): 1, ("orders", 6): 1})


def test_sales_per_minute(golden):
    got = rows(m.sales_per_minute(ev.filter_purchases(golden)), "window_start", "window_end", "total_sales", "total_orders")
    assert got == Counter({
        (ts("2024-01-01T10:00:00"), ts("2024-01-01T10:01:00"), 120.5, 2): 1,
        (ts("2024-01-01T10:01:00"), ts("2024-01-01T10:02:00"), 50.0, 2): 1,
        (ts("2024-01-02T00:00:00"), ts("2024-01-02T00:01:00"), None, 1): 1,
    })


def test_avg_ticket(golden):
    got = rows(m.avg_ticket_per_user(ev.filter_purchases(golden)), "user_id", "avg_ticket")
    assert got == Counter({("1", 75.0): 1, ("2", 20.5): 1, ("3", None): 1})


def test_sales_by_product(golden):
    got = rows(m.sales_by_product(ev.filter_purchases(golden)), "product_id", "window_start", "orders_count", "product_revenue")
    assert got == Counter({
        ("100", ts("2024-01-01T10:00:00"), 1, 100.0): 1,
        ("100", ts("2024-01-01T10:01:00"), 1, 50.0): 1,
        ("101", ts("2024-01-01T10:00:00"), 1, 20.5): 1,
        ("101", ts("2024-01-01T10:01:00"), 1, None): 1,
        ("102", ts("2024-01-02T00:00:00"), 1, None): 1,
    })


def test_view_counts_and_top(golden):
    views = ev.filter_views(golden)
    assert rows(m.views_by_category(views), "category", "views_count") == Counter(
        {("Tech", 2): 1, ("Home", 1): 1, (None, 1): 1}
    )
    assert rows(m.views_by_product(views), "product_id", "views_count") == Counter(
        {("100", 2): 1, ("101", 1): 1, ("102", 1): 1}
    )
    top = [(r["rank"], r.product_id, r.views_count) for r in m.top_products(views, 2).orderBy("rank").collect()]
    assert top == [(1, "100", 2), (2, "101", 1)]


def test_top_products_null_last_in_ties(spark):
    views = events_df(spark, [(str(i), p, "c", "page_view", 1.0, "2024-01-01T10:00:00") for i, p in enumerate(["9", None, "10"])])
    top = [r.product_id for r in m.top_products(views, 3).orderBy("rank").collect()]
    assert top == ["10", "9", None]


def test_price_sum_holds_for_any_partitioning(spark):
    prices = [0.1, 0.2, 0.3, 389.31, 99999.99, -12.5] * 50
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    exact = round(sum(int(round(p * 100)) for p in prices) / 100, 2)
    for parts in (1, 3, 7):
        got = df.repartition(parts).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
        got = m.sales_per_minute(got).first()["total_sales"]
        assert got == pytest.approx(exact, rel=1e-12)


def test_conversion_join(golden):
    carts, purchases = ev.filter_cart_events(golden), ev.filter_purchases(golden)
    got = rows(conv.cart_conversions(carts, purchases), "user_id", "product_id", "cart_ts", "purchase_ts")
    assert got == Counter({
        ("1", "100", ts("2024-01-01T10:00:08"), ts("2024-01-01T10:00:10")): 1,
        ("1", "100", ts("2024-01-01T10:00:08"), ts("2024-01-01T10:01:00")): 1,
    })


BOUNDARY = [
    # (user, cart time or None, purchase time or None, product of the purchase)
    ("1", "10:00:00", "10:10:00", "100"),
    ("1", "10:05:00", None, "100"),
    ("2", "10:00:00", "10:00:00", "100"),
    ("3", "10:00:00", "10:20:00", "100"),
    ("4", "10:00:00", "10:20:00.000001", "100"),
    ("5", "10:00:00", "09:59:59", "100"),
    ("6", "10:00:00", "10:01:00", "101"),
]


def _boundary_events(spark):
    out = []
    for user, cart, purchase, product in BOUNDARY:
        if cart:
            out.append((user, "100", "c", "add_to_cart", 1.0, f"2024-01-01T{cart}"))
        if purchase:
            out.append((user, product, "c", "purchase", 1.0, f"2024-01-01T{purchase}"))
    out.append(("7", None, "c", "add_to_cart", 1.0, "2024-01-01T10:00:00"))
    out.append(("7", None, "c", "purchase", 1.0, "2024-01-01T10:01:00"))
    return events_df(spark, out)


def test_conversion_bounds_against_brute_force(spark):
    events = _boundary_events(spark)
    carts, purchases = ev.filter_cart_events(events), ev.filter_purchases(events)
    got = rows(conv.cart_conversions(carts, purchases), "user_id", "product_id", "cart_ts", "purchase_ts")
    c_rows, p_rows = carts.collect(), purchases.collect()
    from datetime import timedelta

    brute = Counter(
        (c.user_id, c.product_id, naive(c.timestamp), naive(p.timestamp))
        for c in c_rows for p in p_rows
        if c.user_id == p.user_id and c.product_id is not None and c.product_id == p.product_id
        and c.timestamp <= p.timestamp <= c.timestamp + timedelta(minutes=20)
    )
    assert got == brute
    assert sum(got.values()) == 4  # user 1 twice, user 2 and user 3 once


def test_conversion_by_user_crosses_products(spark):
    events = _boundary_events(spark)
    got = conv.cart_conversions_by_user(ev.filter_cart_events(events), ev.filter_purchases(events))
    users = Counter(r.user_id for r in got.collect())
    assert users == Counter({"1": 2, "2": 1, "3": 1, "6": 1, "7": 1})
