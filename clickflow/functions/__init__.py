"""Column expressions: payload decoding, event-time parsing, dates, routing and encoding.

Everything here is a built-in Spark expression and never leaves the JVM. Only
decoding uses lambdas, which Spark interprets instead of compiling.
"""

from clickflow.functions.decode import decode_payload, payload_text
from clickflow.functions.event_time import parse_event_time
from clickflow.functions.dates import minute_window_start, utc_date
from clickflow.functions.routing import target_topic
from clickflow.functions.wire import encode_payload, format_event_time

__all__ = [
    "decode_payload",
    "payload_text",
    "parse_event_time",
    "minute_window_start",
    "utc_date",
    "target_topic",
    "encode_payload",
    "format_event_time",
]
