"""JSON parsing with Spark's VARIANT type.

``try_parse_json`` is a strict parser: malformed or truncated text and a leading
byte-order mark give NULL instead of an error, so one bad payload never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def accept_repeated_keys(spark: SparkSession) -> None:
    """Lets objects that repeat a key parse, the last value counting; otherwise they are NULL."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column) -> Column:
    """Text to VARIANT; NULL for anything that is not one valid JSON value."""
    return F.try_parse_json(text)


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT: OBJECT..., ARRAY..., STRING, VOID (JSON null), ...; NULL if absent."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def field(value: Column, key: str) -> Column:
    """The VARIANT at ``key`` of an object; NULL when the key is absent."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def field_text(value: Column, key: str) -> Column:
    """A field as text: strings as they are, numbers in their JSON spelling, JSON null as NULL."""
    return F.try_variant_get(value, f"$.{key}", "string")


def has_key(value: Column, key: str) -> Column:
    return json_type(field(value, key)).isNotNull()


def is_string(value: Column, key: str) -> Column:
    return F.coalesce(json_type(field(value, key)) == F.lit("STRING"), F.lit(False))


def elements(value: Column) -> Column:
    """The elements of a JSON array as ARRAY<VARIANT>; NULL when the value is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")
