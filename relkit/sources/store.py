"""Where jobs write, and how a written table is read back.

Jobs never change a table in place: they write a new version to a folder and
read it back, which also cuts the lineage so later steps do not recompute the
whole history. Output folders live under ``relkit.output.dir`` when the session
sets it, otherwise under the session's ``spark.checkpoint.dir`` (the shared
folder a cluster names for lineage cuts). Nothing falls back to a local
temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "relkit.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            f"(or {OUTPUT_DIR_CONF}) on the session, or pass out_dir"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable with the configured shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs create their run folders."""
    return (_conf(spark, OUTPUT_DIR_CONF) or checkpoint_root(spark) + "/relkit-output").rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job."""
    return f"{output_root(spark)}/{label}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame over what was written."""
    schema = df.schema
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_tables(frames: Mapping[str, DataFrame], root: str, concurrency: int = 4) -> dict[str, DataFrame]:
    """Write independent DataFrames to ``root/<name>`` side by side (one Spark job
    per table, submitted together) and return DataFrames over what was written."""
    names = list(frames)
    if not names:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(names)))) as pool:
        write = inheritable_thread_target(frames[names[0]].sparkSession)(lambda n: write_table(frames[n], f"{root}/{n}"))
        written = list(pool.map(write, names))
    return dict(zip(names, written))


def create_table(spark: SparkSession, schema, path: str, if_not_exists: bool = True) -> DataFrame:
    """``CREATE TABLE [IF NOT EXISTS]``: an empty typed table at ``path``.

    With ``if_not_exists`` an existing table is kept as it is; otherwise an
    existing table is an error.
    """
    mode = "ignore" if if_not_exists else "errorifexists"
    spark.createDataFrame([], schema).write.mode(mode).parquet(path)
    return spark.read.schema(schema).parquet(path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written as many files)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local one)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
