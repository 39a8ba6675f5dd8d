"""Topic routing by event type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.schema import (
    ADD_TO_CART,
    PAGE_VIEW,
    TOPIC_CART_EVENTS,
    TOPIC_ORDERS,
    TOPIC_PAGE_VIEWS,
)


def target_topic(event_type: Column) -> Column:
    """Topic an event belongs on: exact, case-sensitive match; everything else goes to orders."""
    return (
        F.when(event_type == F.lit(PAGE_VIEW), F.lit(TOPIC_PAGE_VIEWS))
        .when(event_type == F.lit(ADD_TO_CART), F.lit(TOPIC_CART_EVENTS))
        .otherwise(F.lit(TOPIC_ORDERS))
    )
