"""Profiling of JSON documents with an unknown schema, and type audits of those with a known one."""

import json
from collections import Counter
from collections.abc import Iterator
from types import EllipsisType, NoneType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    explode,
    get,
    inline,
    struct,
    to_json,
    try_parse_json,
    udf,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from riverstage.functions.documents import parse_json_object
from riverstage.ingest.observations import BODY_FIELDS, MIN_ERROR_STATUS, POINT_FIELDS
from riverstage.scratch import materialize
from riverstage.session import session_settings

# By default a duplicate key makes the whole document unparseable; with this, the last value is kept.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Map Python types and Spark type names to JSON types. ``...`` is the sentinel for a missing key.
JSON_TYPES = {
    EllipsisType: "missing",
    NoneType: "null",
    bool: "boolean",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
EXPECTED_TYPES = {
    "double": "number",
    "string": "string",
    "array": "array",
    "struct": "object",
}
TYPE_COUNTS_SCHEMA = (
    "ARRAY<STRUCT<path: STRING, expected_type: STRING, found_type: STRING, n: BIGINT>>"
)


def profile_documents(pages: DataFrame) -> DataFrame:
    """List the top-level keys of each parseable page, with the length and first item of arrays."""
    # Spark reads the setting during both analysis and execution, so materialize inside the block.
    with session_settings(pages.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        return materialize(_profile_top_level_keys(pages))


def count_response_field_types(responses: DataFrame) -> DataFrame:
    """Count the occurrences of each JSON type for every field read from the response bodies.

    Decoding silently treats a value of the wrong type as missing, so this report is where schema
    drift in the service shows up. A field is counted wherever its parent object or array is
    present. ``first_request_id`` identifies a sample response to inspect.
    """
    schema = DataType.fromDDL(
        f"STRUCT<{BODY_FIELDS.format(point_fields=POINT_FIELDS)}>"
    )
    return (
        responses.filter(col("http_status") < MIN_ERROR_STATUS)
        .select("request_id", inline(_count_field_types(_parseable_body(), schema)))
        .groupBy("path", "expected_type", "found_type")
        .agg(
            F.sum("n").alias("occurrences"),
            count_distinct(struct("request_id")).alias("responses"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def _parseable_body() -> Column:
    return when(parse_json_object("body", "").isNotNull(), col("body"))


def _walk_schema_fields(
    data_type: DataType, path: str
) -> Iterator[tuple[str, str | None, str, str]]:
    """Yield the parent path, key, path and expected JSON type of every field under ``path``.

    The key is ``None`` for array elements.
    """
    children = []
    if isinstance(data_type, ArrayType):
        children = [(None, f"{path}[*]", data_type.elementType)]
    elif isinstance(data_type, StructType):
        children = [
            (field.name, f"{path}.{field.name}", field.dataType) for field in data_type
        ]
    for key, child_path, child_type in children:
        yield path, key, child_path, EXPECTED_TYPES[child_type.typeName()]
        yield from _walk_schema_fields(child_type, child_path)


def _count_field_types(document: Column, schema: DataType) -> Column:
    """Count the JSON types found for each schema field in a well-formed document.

    This uses a Python UDF because Spark must scan a whole variant to determine its type, and
    copies it at every nesting level. The type of a parsed Python value is available directly.
    """
    fields = list(_walk_schema_fields(schema, "$"))

    def count_types(text: str | None) -> list[tuple[str, str, str, int]]:
        values = {"$": [json.loads(text, parse_int=float)] if text else []}
        counts = []
        for parent, key, path, expected_type in fields:
            if key is None:
                values[path] = [
                    item
                    for node in values[parent]
                    if type(node) is list
                    for item in node
                ]
            else:
                values[path] = [
                    node.get(key, ...) for node in values[parent] if type(node) is dict
                ]
            type_counts = Counter(map(type, values[path]))
            counts += [
                (path, expected_type, JSON_TYPES[py_type], n)
                for py_type, n in type_counts.items()
            ]
        return counts

    return udf(count_types, TYPE_COUNTS_SCHEMA, useArrow=True)(document)


def _profile_top_level_keys(pages: DataFrame) -> DataFrame:
    document = try_parse_json(_parseable_body())
    key_values = explode(document.cast("map<string, variant>")).alias(
        "json_key", "value"
    )
    length = array_size("items")
    return (
        pages.select("page_no", key_values)
        .withColumn("items", col("value").try_cast("array<variant>"))
        .select(
            "page_no",
            "json_key",
            length.isNotNull().alias("is_list"),
            length.cast("bigint").alias("list_length"),
            to_json(get("items", 0)).alias("first_item"),
        )
    )
