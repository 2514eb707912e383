"""Session helpers: where jobs keep their tables and cut lineage."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.hourcast.warehouse"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder of its own; on a cluster
    the setting is required, since a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the tables a job writes for the raw tables in ``data_dir``.

    ``spark.hourcast.warehouse`` wins when set; otherwise a folder below the
    checkpoint root, one per input folder so that runs over different inputs
    never mix their outputs.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or f"{checkpoint_root(spark)}/hourcast"
    address = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(address.encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the stored copy.

    Used where one intermediate result feeds several later steps, so the raw
    scan behind it runs once and a lost executor re-reads the checkpoint
    instead of recomputing the whole lineage.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Changes when files of the named tables are added, removed or rewritten."""
    jvm = spark.sparkContext._jvm
    seen = []
    for name in names:
        hpath = jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for s in fs.listStatus(hpath) if fs.exists(hpath) else []:
            seen.append((name, s.getPath().getName(), s.getLen(), s.getModificationTime()))
    return hashlib.sha1(repr(sorted(seen)).encode()).hexdigest()[:12]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder. Callers pass only folders that they wrote themselves in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
