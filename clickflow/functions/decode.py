"""Payload decoding.

The payload is read as UTF-8 text and parsed against the fixed payload schema.
Invalid UTF-8 is turned into null before parsing, because Spark would otherwise
decode it with replacement characters. JSON that is malformed or not an object
gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.schema import PAYLOAD_SCHEMA

# Strict JSON: Spark's parser would otherwise accept single quotes and bare NaN.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}


def payload_text(payload: Column) -> Column:
    """The payload as a string, or null when it is null or not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def _parse_object(text: Column, schema: str) -> Column:
    """The JSON object that ``text`` consists of, or null if it is anything else.

    The parser stops at the end of an object and ignores what follows. So the text
    is parsed as the only element of an array, with a field behind it that is
    reached only if nothing else stands there. Text that closes this array itself
    holds a bracket; only such text is parsed again, as the value of a field.
    """
    parse = lambda t, before, after, kind: F.from_json(
        F.concat(F.lit('{"v":' + before), t, F.lit(after + ',"end":1}')), f"v {kind}, end INT", JSON_OPTIONS
    )
    closes_nothing = lambda t: ~t.contains("]") | parse(t, "", "", "STRING")["end"].isNotNull()
    # A lambda's argument is evaluated once, so the text is parsed once.
    whole = lambda p: F.when(
        (F.size(p["event"]["v"]) == 1) & p["event"]["end"].isNotNull() & closes_nothing(p["text"]), p["event"]["v"][0]
    )
    once = F.struct(parse(text, "[", "]", f"ARRAY<{schema}>").alias("event"), text.alias("text"))
    return F.transform(F.array(once), whole)[0]


def decode_payload(payload: Column) -> Column:
    """Struct of the ten payload fields; null for a malformed payload.

    A price too large for a double is null, as JSON cannot write infinity.
    """
    event = _parse_object(payload_text(payload), PAYLOAD_SCHEMA.simpleString())
    finite = lambda e: e.withField("price", F.when(F.abs(e["price"]) < float("inf"), e["price"]))
    return F.transform(F.array(event), finite)[0]


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object under the same strict options."""
    return _parse_object(text, "STRUCT<_probe: STRING>").isNotNull()


def payload_fields(payload: Column) -> Column:
    """Map of all top-level payload fields to their values (variants); null for a malformed payload.

    A field that occurs twice has two entries. Repeated fields inside a value need
    the setting ``spark.sql.variant.allowDuplicateKeys``.
    """
    return _parse_object(payload_text(payload), "MAP<STRING,VARIANT>")
