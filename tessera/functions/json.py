"""JSON payload helpers built on Spark's variant type.

``try_parse_json`` turns malformed or truncated payloads into null instead of
failing the job, and ``try_variant_get`` casts leniently: a JSON number or a
numeric string both become a number, anything else becomes null. That is the
contract producers need when prices and amounts sometimes arrive as strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Variant of a JSON text, null when it does not parse."""
    return F.try_parse_json(text)


def is_object(text: Column, variant: Column) -> Column:
    """True when the text parsed and its top level is a JSON object."""
    return variant.isNotNull() & F.ltrim(text).startswith("{")


def get(variant: Column, path: str, dtype: str) -> Column:
    """Field at ``path`` cast to ``dtype``; null when absent, JSON null or not castable."""
    return F.try_variant_get(variant, path, dtype)


def get_str(variant: Column, field: str) -> Column:
    """A text field as sent. JSON numbers and booleans render as their text."""
    return F.try_variant_get(variant, f"$.{field}", "string")


def get_double(variant: Column, field: str) -> Column:
    """A number given as a JSON number or a numeric string."""
    return F.try_variant_get(variant, f"$.{field}", "double")


def strict_number(variant: Column, field: str, dtype: str) -> Column:
    """A number given as a JSON number or a plain numeric string; true, "NaN" and the like are null.

    For ``int`` a value without a fraction is needed, however it is written: 2, 2.0 and "2.0" are the same.
    """
    text = F.trim(get_str(variant, field))
    if dtype == "int":
        return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?$"), text.try_cast("double").try_cast("int"))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?$"), text.try_cast("double"))


def get_long(variant: Column, field: str) -> Column:
    return F.try_variant_get(variant, f"$.{field}", "bigint")


def get_int(variant: Column, field: str) -> Column:
    return F.try_variant_get(variant, f"$.{field}", "int")


def get_millis(variant: Column, field: str) -> Column:
    """An epoch-millisecond field as a timestamp."""
    return F.timestamp_millis(F.try_variant_get(variant, f"$.{field}", "bigint"))


def has_field(variant: Column, field: str) -> Column:
    """True when the object carries ``field``, even with a JSON null value."""
    return F.try_variant_get(variant, f"$.{field}", "variant").isNotNull()


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: string, long, double, boolean, null, object or array."""
    s = F.schema_of_variant(value)
    return (F.when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string")
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "long")
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "double")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .otherwise(F.lower(s)))
