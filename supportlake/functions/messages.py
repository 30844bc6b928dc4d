"""Column expressions that decode message bytes and check the ticket contract.

A message is parsed once into a VARIANT; each field's JSON type is then read
from the variant itself, which tells a JSON integer from a float, a string,
a boolean, a JSON null and a missing key. ``from_json`` cannot: it coerces
numbers and objects into strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ticket contract: each field and the one JSON type it must have.
TICKET_JSON_TYPES = (
    ("tweet_id", "BIGINT"),
    ("author_id", "STRING"),
    ("text", "STRING"),
    ("created_at", "STRING"),
)
_SQL_TYPES = {"BIGINT": "bigint", "STRING": "string"}


def decode_utf8(value: Column) -> Column:
    """The bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse(text: Column) -> Column:
    """A VARIANT, or null when the text is not one well-formed JSON value.

    Leading JSON white space and text after the value are tolerated; an
    object that repeats a key is not well formed.
    """
    return F.try_parse_json(text)


def json_kind(variant: Column) -> Column:
    """object, array, string, number, boolean or null; SQL null if unparsed."""
    sch = F.schema_of_variant(variant)
    return (
        F.when(variant.isNull(), F.lit(None).cast("string"))
        .when(sch.startswith("OBJECT"), "object")
        .when(sch.startswith("ARRAY"), "array")
        .when(sch == "STRING", "string")
        .when(sch == "BOOLEAN", "boolean")
        .when(sch == "VOID", "null")
        .otherwise("number")
    )


def field_variant(variant: Column, name: str) -> Column:
    return F.try_variant_get(variant, f"$.{name}", "variant")


def field_type(variant: Column, name: str) -> Column:
    """JSON type of one field: SQL null when missing, 'VOID' when JSON null."""
    return F.schema_of_variant(field_variant(variant, name))


def field_value(variant: Column, name: str, json_type: str) -> Column:
    return F.try_variant_get(variant, f"$.{name}", _SQL_TYPES[json_type])
