"""DataFrame building blocks for ``INSERT ... ON CONFLICT DO NOTHING`` and ``UPDATE ... FROM``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing``."""
    return df.join(existing.select(*key), list(key), "left_anti").select(*df.columns)


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the columns of ``schema`` that ``df`` lacks, as typed nulls."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def update_by_key(
    existing: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Overwrite the existing rows that match ``updates`` on ``key``, and flag them as ``updated``.

    Nulls in ``updates`` also overwrite existing values. Columns found only in ``updates`` are
    added, and no rows are inserted. ``updates`` must be unique on ``key``.
    """
    update_columns = [name for name in updates.columns if name not in key]
    existing = with_missing_columns(existing, updates.schema)
    update_structs = updates.select(*key, struct(*update_columns).alias("_update"))
    is_matched = col("_update").isNotNull()
    new_values = {
        name: when(is_matched, col("_update")[name]).otherwise(col(name))
        for name in update_columns
    }
    return (
        existing.join(update_structs, list(key), "left")
        .withColumns(new_values)
        .select(*existing.columns, is_matched.alias("updated"))
    )
