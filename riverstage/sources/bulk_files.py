"""CSV files and DDL for bulk loading a table into a SQL database without altering its values.

Nulls are written as empty fields and all strings are quoted, so empty strings are distinct from
nulls. Line breaks and backslashes are not escaped. This matches ``COPY ... (FORMAT csv, HEADER)``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from riverstage.functions.columns import null_to_empty
from riverstage.functions.times import format_utc_micros
from riverstage.session import session_settings
from riverstage.sources.files import HadoopFiles

# Spark type names that differ from their standard SQL equivalents.
SQL_TYPES = {
    "STRING": "TEXT",
    "INT": "INTEGER",
    "TIMESTAMP": "TIMESTAMP WITH TIME ZONE",
}

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a task.
ROWS_PER_TASK = 1 << 33

# The JVM does not JIT-compile methods above this size, and record formatting code can exceed it.
CODEGEN_METHOD_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class SqlTable:
    """A SQL table whose first column is the primary key.

    ``references`` maps foreign key columns to the tables they reference.
    """

    name: str
    schema: str
    unique: Sequence[str]
    references: Mapping[str, str] = field(default_factory=dict)

    @property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def definition(self) -> str:
        """Return the ``CREATE TABLE`` statement. All key columns are ``NOT NULL``."""
        primary_key = self.fields.names[0]
        not_null_columns = {primary_key, *self.unique, *self.references}
        lines = []
        for column in self.fields:
            spark_type = column.dataType.simpleString().upper()
            constraint = " NOT NULL" if column.name in not_null_columns else ""
            lines.append(
                f'"{column.name}" {SQL_TYPES.get(spark_type, spark_type)}{constraint}'
            )
        lines += [f"PRIMARY KEY ({primary_key})", f"UNIQUE ({', '.join(self.unique)})"]
        lines += [
            f"FOREIGN KEY ({column}) REFERENCES {table} ({column})"
            for column, table in self.references.items()
        ]
        return f"CREATE TABLE {self.name} (\n    " + ",\n    ".join(lines) + "\n);\n"

    def records(self, df: DataFrame) -> DataFrame:
        """Return each row's ``row_key`` and its CSV ``record``, without a line terminator."""
        record = concat_ws(
            ",", *[null_to_empty(_format_cell(column)) for column in self.fields]
        )
        key = col(self.fields.names[0]).cast("bigint")
        return df.select(key.alias("row_key"), record.alias("record"))

    def write(self, records_df: DataFrame, directory: str) -> None:
        """Write one CSV file with a header per task to a new directory, without a shuffle."""
        header = ",".join(self.fields.names) + "\n"
        fs = HadoopFiles(records_df.sparkSession)
        is_first_row = monotonically_increasing_id() % ROWS_PER_TASK == 0
        lines_df = records_df.select(
            concat(when(is_first_row, header).otherwise(""), "record")
        )
        with session_settings(records_df.sparkSession, CODEGEN_METHOD_LIMIT_SETTINGS):
            lines_df.write.option("maxRecordsPerFile", 0).text(
                directory, compression="none"
            )
        # The first task writes a file even if it has no rows, and that file still needs a header.
        for first_file in fs.glob(f"{directory}/part-00000-*"):
            if not fs.size(first_file):
                fs.write_text(first_file, header)

    def read_keys(self, spark: SparkSession, directory: str) -> DataFrame:
        """Parse a directory's CSV files and return each record's ``row_key`` and ``file_name``."""
        string_schema = ", ".join(f"{name} STRING" for name in self.fields.names)
        reader = spark.read.options(
            header=True, escape='"', multiLine=True, lineSep="\n"
        )
        key = col(self.fields.names[0]).try_cast("bigint")
        return reader.csv(directory, string_schema).select(
            key.alias("row_key"), "_metadata.file_name"
        )

    def read_records(
        self, records_df: DataFrame, directory: str, expected_count: int
    ) -> DataFrame:
        """Read back the ``expected_count`` records written to a directory, avoiding a second copy.

        Reading lines is much cheaper than formatting rows, so this falls back to recomputing
        ``records_df`` only if a record spans multiple lines.
        """
        spark = records_df.sparkSession
        header = ",".join(self.fields.names)
        lines_df = spark.read.text(directory, lineSep="\n").filter(
            col("value") != header
        )
        if lines_df.count() != expected_count:
            return records_df
        key = substring_index("value", ",", 1).try_cast("bigint")
        return lines_df.select(key.alias("row_key"), col("value").alias("record"))


def _format_cell(column: StructField) -> Column:
    value, quote = col(column.name), lit('"')
    if isinstance(column.dataType, StringType):
        return concat(quote, replace(value, quote, lit('""')), quote)
    if isinstance(column.dataType, TimestampType):
        return format_utc_micros(value)
    return value.cast("string")
