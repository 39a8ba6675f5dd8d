"""clickflow: shop event analytics on Spark.

Decodes and validates JSON shop events from a broker or landed files, splits them
into purchases, page views and cart adds, archives them as date-partitioned
Parquet, computes sales and behaviour metrics (per minute, per user, per product,
per category, top products, cart-to-purchase conversions) in batch or as streams,
stores the streaming results as restart-safe changelogs and snapshots, and serves
their current values.
"""

__version__ = "0.1.0"
