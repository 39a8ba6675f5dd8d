"""Approximate queries checked against exact brute-force answers and their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clickflow.operators import events as ev
from clickflow.operators import metrics as m
from clickflow.operators.ingest import valid_events
from clickflow.plans import batch

from helpers import events_df


def test_approx_top_products_within_bounds(spark, sf001):
    views = ev.filter_views(batch.valid(spark, sf001))
    total = views.count()
    exact = {r.product_id: r.views_count for r in m.views_by_product(views).collect()}
    approx = m.approx_top_products(views).orderBy("rank").collect()
    assert [r["rank"] for r in approx] == [1, 2, 3, 4, 5]
    exact_top = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:5]
    for got, (want_id, want_count) in zip(approx, exact_top):
        assert abs(got.views_count - exact[got.product_id]) <= 0.001 * total
        assert abs(exact[got.product_id] - want_count) <= 0.002 * total


def test_approx_top_products_counts_null_product(spark):
    rows = [("1", None, "c", "page_view", 1.0, "2024-01-01T10:00:00")] * 4 + [
        ("1", "a", "c", "page_view", 1.0, "2024-01-01T10:00:00")
    ] * 2
    got = m.approx_top_products(events_df(spark, rows), n=2).orderBy("rank").collect()
    assert [(r.product_id, r.views_count) for r in got] == [(None, 4), ("a", 2)]


def test_lag_quantiles_within_rank_bounds(spark, sf001):
    events = valid_events(batch.messages(spark, sf001), keep=["topic", "broker_ts"])
    lags = events.select(
        "topic", ((F.unix_micros("broker_ts") - F.unix_micros("timestamp")) / 1e6).alias("lag")
    ).collect()
    by_topic: dict[str, list[float]] = {}
    for r in lags:
        by_topic.setdefault(r.topic, []).append(r.lag)
    got = m.event_lag_quantiles(events).collect()
    assert {(r.topic, r.q) for r in got} == {(t, q) for t in by_topic for q in m.LAG_QUANTILES}
    for r in got:
        values = sorted(by_topic[r.topic])
        n = len(values)
        # Ranks (1-based) at which the reported value occurs in the sorted lags.
        lo = next(i for i, v in enumerate(values) if v >= r.lag_seconds - 1e-9) + 1
        hi = max(i for i, v in enumerate(values) if v <= r.lag_seconds + 1e-9) + 1
        target = r.q * n
        slack = 0.001 * n
        assert lo - slack - 1 <= target <= hi + slack + 1, (r.topic, r.q, lo, hi, target)
        assert not math.isnan(r.lag_seconds)
