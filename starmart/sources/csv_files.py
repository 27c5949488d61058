"""Readers for CSV files with positional columns and free-text fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from starmart.schemas.table import STRING

REJECTED_RECORD = "rejected_record"


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options. By default, quotes are escaped by doubling and backslashes are literal.

    With the default ``line_separator``, records may end in LF or CRLF, and line breaks inside quotes are preserved.
    A trailing carriage return in a record's last field is treated as part of the line ending.

    Multiline files are not splittable across tasks, so large inputs should be delivered
    as multiple files or read with ``multiline`` disabled.
    """

    header: bool = False
    separator: str = ","
    quote: str = '"'
    escape: str = '"'
    multiline: bool = True
    line_separator: str = "\n"

    def options(self) -> dict[str, str | bool]:
        """Return the Spark CSV reader and writer options for this dialect."""
        return {
            "header": self.header,
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.escape,
            "multiLine": self.multiline,
            "lineSep": self.line_separator,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read a CSV export. Empty fields become null, and a record with the wrong field count fails the job."""
    error_expr = raise_error(concat(lit("Malformed CSV record: "), REJECTED_RECORD))
    df = read_csv_delivery(spark.read, path, schema, dialect)
    return df.where(when(isnotnull(REJECTED_RECORD), error_expr).otherwise(True)).drop(
        REJECTED_RECORD
    )


def read_csv_delivery(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read string columns in permissive mode, capturing malformed records in an extra ``rejected_record`` column."""
    # Disable column pruning: Spark only validates the field count when it parses every field.
    reader = reader.options(**dialect.options(), columnPruning=False)
    read_schema = StructType([*schema, StructField(REJECTED_RECORD, STRING)])
    df = reader.csv(
        path,
        schema=read_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=REJECTED_RECORD,
    )
    if dialect.line_separator != "\n":
        return df
    # Handle CRLF here: Spark's line ending detection is misled by quoted line breaks and then rewrites them.
    first_col, *_, last_col = schema.names
    trimmed_df = df.withColumns(
        {
            name: regexp_replace(name, r"\r\z", "")
            for name in (last_col, REJECTED_RECORD)
        }
    )
    is_blank = col(first_col).eqNullSafe("\r") & col(REJECTED_RECORD).eqNullSafe("")
    return trimmed_df.where(~is_blank).withColumn(last_col, nullif(last_col, lit("")))
