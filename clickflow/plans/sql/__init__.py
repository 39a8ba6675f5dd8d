"""Reference SQL (DuckDB dialect) stating what each batch job returns.

Each ``<name>.sql`` holds the body of one query over views named after the
tables (``shop_messages``, ``sales_minute_log`` ...). Bodies that read events
build on the CTEs of ``events_prelude.sql`` (``fields``, ``parsed``, ``valid``),
which decode and validate the records the same way the Spark jobs do. The test
suite runs these in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "events_prelude"
READS = "-- reads "

# Jobs whose final result equals another query's: streams that end in the same
# state as the batch aggregate, and archive jobs that return the archive rows.
SAME_RESULT = {
    "stream_ingest_files": "valid_events",
    "stream_ingest_events": "valid_events",
    "stream_sales_changelog": "sales_per_minute",
    "console_sales_monitor": "sales_per_minute",
    "archive_sales_per_minute": "sales_per_minute",
    "stream_sales_by_product": "sales_by_product",
    "stream_avg_ticket_changelog": "avg_ticket_per_user",
    "resume_ticket_changelog": "avg_ticket_per_user",
    "stream_category_views_changelog": "views_by_category",
    "stream_top_products_snapshot": "top_products",
    "stream_cart_conversions": "cart_conversions",
    "typed_event_archive": "stored_archive_rows",
    "read_archive_dates": "stored_archive_rows",
    "compact_archive_partitions": "stored_archive_rows",
    "upsert_sales_current": "serve_sales_series",
    "upsert_ticket_current": "serve_avg_ticket",
}


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    files = {
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != f"{PRELUDE}.sql"
    }
    return sorted(files | set(SAME_RESULT))


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name``: the shared prelude followed by its body."""
    body = _read(SAME_RESULT.get(name, name))
    prelude = _read(PRELUDE)
    if body.startswith(READS):
        # A body that reads other record tables says so in its first line.
        tables = body.splitlines()[0].removeprefix(READS).split(",")
        body = body.split("\n", 1)[1]
        records = " UNION ALL ".join(f"SELECT topic, kafka_partition, kafka_offset, broker_ts, payload FROM {t.strip()}" for t in tables)
        prelude = prelude.replace("FROM shop_messages", f"FROM ({records})")
    if body.lstrip().upper().startswith("WITH "):
        # A body with its own CTE list joins the prelude's list.
        body = ",\n" + body.lstrip()[len("WITH ") :]
    return prelude + "\n" + body
