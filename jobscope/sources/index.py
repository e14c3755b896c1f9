"""Readers of the URL index and of the stored job index in its layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.schemas import INDEX_COLUMNS, INDEX_SCHEMA, MONTHLY_INDEX_SCHEMA
from jobscope.sources.crawl_store import crawl_folders
from jobscope.sources.formats import CSV_OPTIONS, unescape_texts


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> None:
    """Raise unless df has exactly the expected column names and types.

    Only footers are read to get df's schema, so this costs no data scan.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in expected.fields}
    missing = [n for n in want if n not in have]
    extra = [n for n in have if n not in want]
    wrong = [f"{n}: stored {have[n].simpleString()}, declared {want[n].simpleString()}"
             for n in want if n in have and have[n] != want[n]]
    if missing or extra or wrong:
        raise SchemaMismatch(f"{what} does not match its declared schema; missing={missing} "
                             f"extra={extra} wrong types={wrong}")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet URL index with its declared 31 columns, in declared order.

    A stored column of another type fails the read instead of being cast.
    Filters and projections applied later still reach the Parquet scan.
    """
    df = spark.read.parquet(path)
    check_schema(df, INDEX_SCHEMA, f"URL index at {path}")
    return df.select(*INDEX_COLUMNS)


def read_job_index(spark: SparkSession, root: str) -> DataFrame:
    """The stored job index of all crawls, as its latest runs left it (see crawl_store).

    The declared schema is given to the reader, so no footer is sampled and the
    crawl partition column keeps its string type.
    """
    folders = crawl_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).option("basePath", root).parquet(*folders).select(*INDEX_COLUMNS)


def read_monthly_index(spark: SparkSession, root: str, year: int | None = None,
                       month: int | None = None) -> DataFrame:
    """The month-partitioned job index, whole or for one year and month.

    With year and month given, the filter lands on the partition columns, so
    only that folder is listed and scanned (PartitionFilters in the plan).
    """
    df = spark.read.schema(MONTHLY_INDEX_SCHEMA).option("basePath", root).parquet(root)
    if year is not None:
        df = df.where(F.col("fetch_year") == F.lit(int(year)))
    if month is not None:
        df = df.where(F.col("fetch_month") == F.lit(int(month)))
    return df.select(*[f.name for f in MONTHLY_INDEX_SCHEMA.fields])


def _typed_from_strings(df: DataFrame, schema: T.StructType, extra: list[str] = ()) -> DataFrame:
    """Bind string columns by header name and cast them to the declared types.

    A value that does not parse as its type fails the job (ANSI casts).
    """
    names = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise SchemaMismatch(f"CSV header lacks columns {missing}")
    cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, *[F.col(c) for c in extra])


def _headed_csv(reader: DataFrameReader, paths: str | Sequence[str]) -> DataFrame | None:
    """All columns as strings, named by the header; None if there is no file to take it from."""
    try:
        return reader.options(**dict(CSV_OPTIONS, header="true", enforceSchema="false")).csv(paths)
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        return None


def read_index_csv(spark: SparkSession, root: str, folders: Sequence[str] | None = None) -> DataFrame:
    """A headed CSV copy of the job index stored in one folder per crawl; no files give no rows.

    Reads every shard under root (or under the given folders of it) in one scan. Columns
    bind by header name and are cast to the declared types; crawl comes from the folder name.
    """
    raw = _headed_csv(spark.read.option("basePath", root), root if folders is None else list(folders)) if folders != [] else None
    return spark.createDataFrame([], INDEX_SCHEMA) if raw is None else _typed_from_strings(unescape_texts(raw), INDEX_SCHEMA)


def read_index_shards(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Every *.csv shard of a stored job index folder, typed, with each row's shard file.

    recursive also reads the shards in folders below; otherwise only the folder's own
    files are. One scan over all shards; the shard path comes from the file metadata, so
    nothing is listed or looped over on the driver. crawl is taken from a crawl=... folder
    name when the files do not carry it. No shards give no rows.
    """
    if recursive:
        raw = _headed_csv(spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true"), folder)
    else:
        raw = _headed_csv(spark.read, f"{folder}/*.csv")
    if raw is None:
        return spark.createDataFrame([], INDEX_SCHEMA).withColumn("shard", F.lit(""))
    raw = unescape_texts(raw).withColumn("shard", F.col("_metadata.file_path"))
    if "crawl" not in raw.columns:
        from_path = F.regexp_extract(F.col("shard"), "crawl=([^/]+)/", 1)
        raw = raw.withColumn("crawl", F.when(from_path != "", F.url_decode(from_path)))
    return _typed_from_strings(raw, INDEX_SCHEMA, extra=["shard"])
