"""Strict JSON parsing and compact JSON serialization."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    translate,
    try_element_at,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from riverstage.functions.columns import ColumnOrName, as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: ColumnOrName, schema_ddl: str) -> Column:
    """Parse a JSON object into a struct with the ``schema_ddl`` fields; null for any other input.

    A field or array element of the wrong type becomes null, even if it is a string containing
    JSON, and the other array elements keep their positions. String fields are the exception: they
    accept any value as its JSON text. Only documents that fail strict parsing are parsed again.
    """
    text = as_column(text)
    schema = DataType.fromDDL(f"STRUCT<{schema_ddl}>")
    is_well_formed = _parse_strict(text, StructType(), otherwise=lit(None)).isNotNull()
    lenient_result = _parse_per_element(text, _to_structure_variant(text), schema)
    return _parse_strict(text, schema, otherwise=when(is_well_formed, lenient_result))


def to_compact_json(*fields: ColumnOrName) -> Column:
    """Serialize the fields as a compact JSON object, keeping nulls and using UTC timestamps."""
    return to_json(struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"})


def _parse_strict(text: Column, schema: StructType, otherwise: Column) -> Column:
    """Parse exactly one JSON object matching ``schema``, falling back to ``otherwise``.

    ``from_json`` alone ignores trailing text and can return partial results for malformed input.
    To detect both, the text is wrapped in an array and followed by a sentinel object with a random
    key. The sentinel is the second of two elements only if the text is exactly one complete value.
    """
    sentinel_key = f"seal_{uuid.uuid4().hex}"
    element_schema = StructType([*schema]).add(sentinel_key, "boolean")
    parsed = from_json(
        concat(
            lit(f'{{"{sentinel_key}":['), text, lit(f',{{"{sentinel_key}":true}}]}}')
        ),
        StructType()
        .add(sentinel_key, ArrayType(element_schema))
        .add("problem", "string"),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "problem"},
    )

    def extract_document(result: Column) -> Column:
        document = get(result[sentinel_key], 0)
        sentinel = get(result[sentinel_key], 1)
        is_valid = (
            result["problem"].isNull()
            & (size(result[sentinel_key]) == 2)
            & sentinel[sentinel_key]
        )
        document_fields = struct(*[document[name].alias(name) for name in schema.names])
        return when(is_valid & document.isNotNull(), document_fields).otherwise(
            otherwise
        )

    return _bind_once(parsed, extract_document)


def _to_structure_variant(text: Column) -> Column:
    """Parse well-formed JSON into a variant, with objects as arrays of alternating keys and values.

    A variant preserves the JSON type of every value, but would reject objects with duplicate keys.
    """
    return try_parse_json(translate(text, "{:}", "[,]"))


def _parse_per_element(
    text: Column, structure: Column, data_type: ArrayType | StructType
) -> Column:
    """Parse JSON recursively, reading array elements as strings first.

    A single mistyped element makes ``from_json`` discard the whole array. Once read as a string,
    nested JSON looks the same as a string containing JSON, so ``structure`` distinguishes the two.
    """
    children = structure.try_cast("array<variant>")
    if isinstance(data_type, ArrayType):
        items = from_json(text, ArrayType(StringType()), STRICT_JSON_OPTIONS)
        item_type = data_type.elementType
        return zip_with(
            items,
            children,
            lambda item, child: _parse_per_element(item, child, item_type),
        )
    nested_names = {
        field.name
        for field in data_type
        if isinstance(field.dataType, ArrayType | StructType)
    }
    shallow_fields = [
        StructField(f.name, StringType()) if f.name in nested_names else f
        for f in data_type
    ]

    def parse_nested_fields(parent: Column, keys_and_values: Column) -> Column:
        values = {name: parent[name] for name in data_type.names}
        for name in nested_names:
            child = _last_value_for_key(keys_and_values, name)
            values[name] = _parse_per_element(
                parent[name], child, data_type[name].dataType
            )
        fields = struct(*[value.alias(name) for name, value in values.items()])
        return when(keys_and_values.isNotNull(), fields)

    # Bind both values in one lambda, since each level of lambda nesting slows down plan analysis.
    parsed = from_json(text, StructType(shallow_fields), STRICT_JSON_OPTIONS)
    return zip_with(array(parsed), array(children), parse_nested_fields)[0]


def _last_value_for_key(keys_and_values: Column, key: str) -> Column:
    def is_value_for_key(_: Column, index: Column) -> Column:
        return (index % 2 == 1) & (
            get(keys_and_values, index - 1).try_cast("string") == key
        )

    return try_element_at(F.filter(keys_and_values, is_value_for_key), lit(-1))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so it is not re-evaluated for each use in ``func``."""
    return transform(array(value), func)[0]
