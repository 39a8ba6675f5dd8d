"""Edges of visits, the store report and the field inventory, on made-up records."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.operators.inventory import payload_field_inventory
from clickflow.operators.metrics import store_sales_report
from clickflow.operators.sessions import activity_slots, user_sessions
from clickflow.schema import EVENT_SCHEMA

from helpers import events_df, naive, records, ts


def visits(spark, rows, pause=30):
    found = user_sessions(activity_slots(events_df(spark, rows), pause), pause).collect()
    return sorted((r["user_id"], naive(r["session_start"]), naive(r["session_end"]), *r[3:]) for r in found)


def test_a_pause_of_exactly_the_limit_does_not_end_a_visit(spark):
    view = lambda user, when, product="1": (user, product, None, "page_view", 5.0, when)
    rows = [
        view("a", "2024-01-01T23:50:00"),
        view("a", "2024-01-02T00:20:00", None),
        ("a", "2", None, "purchase", None, "2024-01-02T00:20:00"),
        view("a", "2024-01-02T00:50:00.000001"),
        view(" a", "1969-12-31T23:59:59"),
        view(" a", "1970-01-01T00:00:01"),
    ]
    assert visits(spark, rows) == [
        (" a", ts("1969-12-31T23:59:59"), ts("1970-01-01T00:00:01"), 2, 2, 0, 0, 1, None),
        ("a", ts("2024-01-01T23:50:00"), ts("2024-01-02T00:20:00"), 3, 2, 0, 1, 2, None),
        ("a", ts("2024-01-02T00:50:00.000001"), ts("2024-01-02T00:50:00.000001"), 1, 1, 0, 0, 1, None),
    ]
    assert len(visits(spark, rows, 1)) == 4
    assert visits(spark, []) == []


def test_an_unknown_store_is_not_a_subtotal_and_a_buyer_counts_once(spark):
    when = ts("2024-01-01T10:00:00")
    sale = lambda user, price, store, city, province: (user, "1", None, "purchase", price, when, store, None, city, province)
    rows = [sale("a", 1.0, None, "x", "p"), sale("a", None, "s", "x", "p"), sale("b", 2.0, "s", "x", "q"), sale("a", None, None, None, None)]
    report = store_sales_report(spark.createDataFrame(rows, EVENT_SCHEMA)).drop("fecha")
    assert {tuple(r) for r in report.collect()} == {
        ("store", "p", "x", None, 1.0, 1, 1),
        ("store", "p", "x", "s", None, 1, 1),
        ("store", "q", "x", "s", 2.0, 1, 1),
        ("store", None, None, None, None, 1, 1),
        ("city", "p", "x", None, 1.0, 2, 1),
        ("city", "q", "x", None, 2.0, 1, 1),
        ("city", None, None, None, None, 1, 1),
        ("province", "p", None, None, 1.0, 2, 1),
        ("province", "q", None, None, 2.0, 1, 1),
        ("province", None, None, None, None, 1, 1),
        ("date", None, None, None, 3.0, 4, 2),
    }


def test_repeated_escaped_and_nested_fields(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payloads = [
        '{"price":1,"price":2,"price":"3","USER_ID":null}',
        '{"\\u0070rice":1e400,"in":{"a":1,"a":2},"list":[1],"ok":true,"":-0.0}',
        '{"price":123456789012345678901234567890123456789012}',
        '{"price":1} {}',
        "[1]",
        '{"cut":1',
        "{}",
        "",
        None,
        b'{"x":"\xff"}',
    ]
    found = payload_field_inventory(records(spark, payloads))
    assert {(r["field"], r["json_type"], r["records"], r["kept"]) for r in found.collect()} == {
        ("price", "number", 3, True),
        ("price", "string", 1, False),
        ("USER_ID", "null", 1, False),
        ("in", "object", 1, False),
        ("list", "array", 1, False),
        ("ok", "boolean", 1, False),
        ("", "number", 1, False),
    }
    assert found.where(F.col("topic") != "orders").count() == 0
