"""Strict JSON parsing that neither repairs malformed documents nor coerces types.

``from_json`` reads ``{"text": 404}`` as the string ``"404"`` and ignores anything after the first
value of a line. Here a value is accepted only if it has the declared JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from postlens.primitives.reuse import with_column_evaluated_once

# Maps each declared type to the variant type names it accepts, ignoring precision and scale.
_ACCEPTED_VARIANT_TYPES = {
    "string": "'STRING'",
    "boolean": "'BOOLEAN'",
    "bigint": "'BIGINT'",
    "double": "'BIGINT', 'DECIMAL', 'DOUBLE'",
}

_ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _is_object(variant: str, path: str) -> str:
    return f"try_variant_get({variant}, '{path}', 'struct<_: int>') IS NOT NULL"


def _typed_value_sql(variant: str, path: str, data_type: DataType) -> str:
    """Build SQL that extracts ``path`` from ``variant``, giving null on a type mismatch."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"'{field.name}', {_typed_value_sql(variant, f'{path}.{field.name}', field.dataType)}"
            for field in data_type
        )
        return f"IF({_is_object(variant, path)}, named_struct({fields}), NULL)"
    if isinstance(data_type, ArrayType):
        items = f"try_variant_get({variant}, '{path}', 'array<variant>')"
        return f"transform({items}, item -> {_typed_value_sql('item', '$', data_type.elementType)})"
    type_name = data_type.simpleString()
    actual_type = (
        f"substring_index(schema_of_variant(variant_get({variant}, '{path}')), '(', 1)"
    )
    return f"IF({actual_type} IN ({_ACCEPTED_VARIANT_TYPES[type_name]}), try_variant_get({variant}, '{path}', '{type_name}'), NULL)"


def parse_json_objects(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Add ``is_object`` and one column per field of ``schema``, parsing each text once.

    ``is_object`` indicates whether the text is exactly one well-formed JSON object. A field is null
    if it is missing or has the wrong type; unknown fields are ignored. Duplicate keys resolve to
    the last value. Spark supports that only through a session setting, which this function enables.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS, "true")
    # Wrap the text in an array with its own hash as a sentinel. The sentinel parses as the second
    # element only if the text was one complete value with no trailing content.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, format_string(",%s]", sentinel)))
    parsed = with_column_evaluated_once(df, "_json", wrapped)
    is_valid = try_variant_get("_json", "$[1]", "bigint") == sentinel
    validated = with_column_evaluated_once(
        parsed, "_json", when(is_valid, col("_json"))
    )
    return validated.selectExpr(
        "* EXCEPT (_json)",
        f"{_is_object('_json', '$[0]')} AS is_object",
        *(
            f"{_typed_value_sql('_json', f'$[0].{f.name}', f.dataType)} AS `{f.name}`"
            for f in schema
        ),
    )
