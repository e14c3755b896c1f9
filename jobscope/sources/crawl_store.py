"""A stored table kept by crawl, where every run replaces whole crawls.

Each run writes its rows into a folder of its own and then adds one small file to the
manifest: which crawls it replaced, and which of them have rows. Readers follow the
manifest. So a crawl that has no rows any more reads back empty, and a run that is stopped
before its last step changes nothing. Replaced folders stay for the storage's own expiry;
two runs on one store must not overlap.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "number long, crawl string, folder string, has_rows boolean"


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST)


def replace_crawls(df: DataFrame, root: str, crawls: Iterable[str], write: Callable[[DataFrame, str], None]) -> None:
    """Store df as the whole content of the given crawls; write(df, folder) must partition by crawl.

    df must hold rows of these crawls only.
    """
    spark, folder, seen = df.sparkSession, f"run={uuid.uuid4().hex[:12]}", Observation()
    write(df.observe(seen, F.collect_set("crawl").alias("crawls")), f"{root}/{folder}")
    filled = set(seen.get["crawls"])
    number = (_manifest(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    rows = [(number, crawl, folder, crawl in filled) for crawl in sorted({*crawls} | filled)]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def crawl_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders that hold the store's rows now, one for each crawl that has any."""
    latest = _manifest(spark, root).groupBy("crawl").agg(F.max_by(F.struct("folder", "has_rows"), "number").alias("now"))
    return sorted(f"{root}/{r.now.folder}/crawl={r.crawl}" for r in latest.collect() if r.now.has_rows)


def read_crawls(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of the store now, with the columns of schema."""
    folders = crawl_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*schema.names)
