"""Strict parsing of JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_END_SENTINEL = "end of payload"


def parse_json_object(payload: Column, field_types: dict[str, DataType]) -> Column:
    """Parse top-level fields into a struct, or null unless `payload` is exactly one JSON object.

    Spark's JSON functions stop after the first value and ignore trailing content. To detect it,
    the payload is wrapped in an array and followed by a sentinel element. The sentinel holds the
    payload's hash, so the payload cannot spoof it.
    """
    fields = [StructField(name, data_type) for name, data_type in field_types.items()]
    schema = ArrayType(StructType([*fields, StructField(_END_SENTINEL, LongType())]))
    checksum = F.xxhash64(payload)
    wrapped = F.concat(
        F.lit("["),
        payload,
        F.lit(f',{{"{_END_SENTINEL}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & (F.get(pair, 1)[_END_SENTINEL] == checksum),
            F.get(pair, 0),
        )

    # Transform a single-element array so the parsed value is used three times but evaluated once.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
        ),
        0,
    )


def _string_or_null(value: Column) -> Column:
    strings = F.filter(F.array(value), lambda x: F.schema_of_variant(x) == "STRING")
    return F.get(strings, 0).cast("string")


def get_string_field(payload: Column, name: str) -> Column:
    """Return field `name` if it is a string and `payload` is exactly one JSON object, else null."""
    return _string_or_null(parse_json_object(payload, {name: VariantType()})[name])


def get_variant_string_field(variant: Column, name: str) -> Column:
    """Return field `name` if it is a string and `variant` is an object, else null."""
    return _string_or_null(F.try_variant_get(variant, f"$.{name}", "variant"))
