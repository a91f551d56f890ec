"""CSV files whose quoted fields may hold line breaks, commas and quotes.

A record ends at the first line break outside quotes, so a file is read by one
task from its start; many files are read side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A quote within a field is doubled; a backslash is a character like any other.
DIALECT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def write_records(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files with a header to the new folder ``path``; every text is quoted, nulls are empty."""
    rows.write.options(**DIALECT, quoteAll="true", lineSep="\n", nullValue="", emptyValue="").csv(path)


def read_records(spark: SparkSession, path: str, schema: str | None = None, line_end: str | None = "\n") -> DataFrame:
    """Read CSV files with a header, one row per record; empty fields are null.

    All other values are as in the file, white space, line breaks and
    backslashes included. Without a schema all columns are text. ``line_end``
    separates records; with None it is found in each file.
    """
    reader = spark.read.options(**DIALECT, multiLine="true", nullValue="", maxColumns="20480")
    if line_end:
        reader = reader.option("lineSep", line_end)
    return (reader.schema(schema) if schema else reader).csv(path)
