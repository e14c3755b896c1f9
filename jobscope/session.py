"""Session helpers: where jobs keep their intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Removes a query's shuffle files when it ends; a stored table never reads them again.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs write their stored tables and streaming progress below it, so they
    survive the loss of any executor. When the setting is absent and Spark
    runs in local mode (a laptop or a test), a local folder is created and
    registered as the checkpoint folder; on a cluster an absent setting is an
    error, because a machine-local folder would not be shared.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return str(d).rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs store tables and progress there")
    d = tempfile.mkdtemp(prefix="jobscope-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/") if spark.sparkContext.getCheckpointDir() else d


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/jobscope-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write df as Parquet below the cluster's shared folder, or in a folder below it, and read it back.

    This cuts the lineage, survives the loss of executors, and lets Spark plan
    later joins by the table's real size.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}" if folder else run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for tables that nothing reads after the block; it is removed with them."""
    folder = run_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value when they are sent to executors.

    Executors then need no installed copy of this package for code that runs
    inside tasks (data source readers, pandas functions).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
