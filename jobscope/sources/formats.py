"""Text-file options shared by every CSV writer and reader of this package.

Spark's CSV defaults lose data: they trim spaces, read an empty string as
NULL, cut timestamps to milliseconds and escape quotes in a way other tools do
not read. These options make a write followed by a read give back the same
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS: dict[str, str] = {
    # NULL is written as \N and an empty string as "", so each reads back as itself.
    "nullValue": "\\N",
    "emptyValue": "",
    # RFC 4180 quoting: a quote inside a value is doubled.
    "quote": '"',
    "escape": '"',
    # Values may hold line breaks.
    "multiLine": "true",
    # A carriage return in the first rows must not be taken for the line end.
    "lineSep": "\n",
    # Keep leading and trailing spaces on both sides.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Microsecond timestamps with their offset.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# Writers quote the empty string; readers turn "" back into an empty string.
CSV_WRITE_OPTIONS: dict[str, str] = dict(CSV_OPTIONS, emptyValue='""')


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({c: change(F.col(f"`{c}`")) for c, kind in df.dtypes if kind == "string"})


def escape_texts(df: DataFrame) -> DataFrame:
    """Texts as written: one that begins with a backslash gets another, so that the text \\N is not taken for NULL."""
    return _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))


def unescape_texts(df: DataFrame) -> DataFrame:
    """Texts as they were before escape_texts."""
    return _texts(df, lambda c: F.when(c.startswith("\\\\"), F.substr(c, F.lit(2))).otherwise(c))
