"""Writers: delimited text and Parquet, with read-back helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.sources.formats import CSV_OPTIONS, CSV_WRITE_OPTIONS, escape_texts, unescape_texts

WRITE_MODES = ("errorifexists", "overwrite", "append", "ignore")


def write_csv(df: DataFrame, path: str, delimiter: str = ",", header: bool = False, num_files: int = 0,
              order_by: Sequence[str] = (), mode: str = "errorifexists",
              partition_by: Sequence[str] = ()) -> None:
    """Write df as delimited text.

    num_files >= 1 gives exactly that many files: rows are first spread by a
    round-robin shuffle (or by range of order_by) so files are even in size.
    order_by sorts rows inside each file after that. mode 'errorifexists'
    fails when the path exists; 'overwrite' replaces it.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    if num_files < 0:
        raise ValueError("num_files must be >= 0")
    out = df
    if num_files >= 1:
        if order_by:
            out = out.repartitionByRange(num_files, *[F.col(c) for c in order_by], F.xxhash64(*out.columns))
        else:
            out = out.repartition(num_files)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    writer = (escape_texts(out).write.mode(mode).options(**CSV_WRITE_OPTIONS)
              .option("sep", delimiter).option("header", "true" if header else "false"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema, delimiter: str = ",", header: bool = False) -> DataFrame:
    """Read text written by write_csv with the same options, typed by schema (bound by position)."""
    return unescape_texts(spark.read.options(**CSV_OPTIONS).option("sep", delimiter)
                          .option("header", "true" if header else "false")
                          .option("enforceSchema", "false" if header else "true")
                          .schema(schema).csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
                  dynamic_overwrite: bool = False) -> None:
    """Write df as Parquet, one folder per value of the partition columns.

    With dynamic_overwrite, an overwrite replaces only the partitions present
    in df and leaves the others untouched.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    writer = df.write.mode(mode)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read Parquet written by write_parquet from its root, partition columns restored."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
