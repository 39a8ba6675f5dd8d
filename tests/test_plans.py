"""Plan shape: pruned scans, one JSON parse, top-k without a full sort, no Python, no nested loops."""

from __future__ import annotations

from clickflow.plans import archive, batch, serving


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(batch.valid_events(spark, sf001))
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "payload:binary" in read_schema and "broker_ts" not in read_schema


def test_payload_parsed_once(spark, sf001):
    for df in (batch.valid_events(spark, sf001), batch.sales_per_minute(spark, sf001), batch.encode_events(spark, sf001)):
        plan = physical(df)
        # The other parse only looks at payloads that hold a closing bracket.
        assert plan.count("from_json(StructField(v,ArrayType(") == 1 and plan.count("from_json(") == 2, plan
        assert plan.count("regexp_replace(") == 1, plan


def test_top_products_is_a_top_k(spark, sf001):
    plan = physical(batch.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_aggregates_are_partial_before_shuffle(spark, sf001):
    plan = physical(batch.avg_ticket_per_user(spark, sf001))
    assert "partial_avg" in plan


def test_no_python_and_no_nested_loops(spark, sf001):
    frames = [
        batch.cart_conversions(spark, sf001),
        batch.cart_conversions_by_user(spark, sf001),
        batch.rejected_messages(spark, sf001),
        serving.serve_sales_series(spark, sf001),
        serving.serve_top_products(spark, sf001),
    ]
    for df in frames:
        plan = physical(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan, (bad, plan)


def test_conversion_join_uses_time_buckets_as_keys(spark, sf001):
    plan = physical(batch.cart_conversions(spark, sf001))
    assert "c_bucket" in plan and "p_bucket" in plan


def test_archive_range_read_prunes_partitions(spark, sf001):
    df = archive.archive_sales_per_minute(spark, sf001, "2026-03-02", "2026-03-02")
    plan = physical(df)
    assert "PartitionFilters: [isnotnull(fecha" in plan


def test_types_are_filtered_before_times_are_parsed(spark, sf001):
    plan = physical(batch.sales_per_minute(spark, sf001))
    # Operators are printed from the last to the first.
    assert plan.index("_ts_parts") < plan.index("= purchase)") < plan.index("from_json(")


def test_conversions_join_stored_events_that_were_decoded_once(spark, sf001):
    plan = physical(batch.cart_conversions(spark, sf001))
    assert "from_json(" not in plan and "carts-and-purchases" in plan
