"""Which fields producers really send, against the fixed event schema that decoding applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.decode import payload_fields
from clickflow.schema import TEXT_FIELDS

# Leading word of a value's schema, and the name of its JSON type; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def json_type(value: Column) -> Column:
    """JSON type of a variant value; a missing one is ``null``."""
    kind = F.regexp_extract(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "^[A-Z]+", 0)
    names = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    return F.coalesce(names[kind], F.lit("number"))


def payload_field_inventory(messages: DataFrame) -> DataFrame:
    """Every top-level payload field per topic and JSON type: number of records, when seen, and if decoding keeps it.

    A record that repeats a field with the same type counts once. Payloads that
    are no JSON object are left out. Counts are combined before the shuffle, so a
    field that every record has is no burden.
    """
    described = lambda entry: F.struct(entry["key"].alias("field"), json_type(entry["value"]).alias("json_type"))
    fields = F.array_distinct(F.transform(F.map_entries(payload_fields(F.col("payload"))), described))
    kept = (F.col("field").isin(TEXT_FIELDS) & (F.col("json_type") != "null")) | (
        (F.col("field") == "price") & (F.col("json_type") == "number")
    )
    return (
        messages.select("topic", "broker_ts", F.inline(fields))
        .groupBy("topic", "field", "json_type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("kept", kept)
    )
