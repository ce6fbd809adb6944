"""Session-level helpers: where jobs read tables and where they write their outputs.

Jobs never invent a machine-local scratch folder on a cluster. Every output a job
writes goes under the shared folder the cluster names in ``spark.checkpoint.dir``;
a local session without that setting (a laptop or a test) gets a fresh temporary
folder, which is then also registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``; a local path without a scheme is made absolute."""
    base = data_dir.rstrip("/")
    if "://" not in base and not base.startswith("file:"):
        base = os.path.abspath(base)
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local-mode session may fall back to
    a new temporary folder; a cluster session without the setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some versions refuse runtime changes to core settings; the context's
            # checkpoint folder set below is found by the next call instead.
            pass
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job``."""
    return f"{shared_root(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor never repeats the work before it,
    and gives Spark the true size of the table: a later join broadcasts it only
    if that size is below ``spark.sql.autoBroadcastJoinThreshold``. A checkpoint
    keeps the estimated size instead. Joins multiply estimates, so in a loop of
    joins these become numbers of so many digits that planning hardly ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` of ``path`` and the ``Path`` object for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath
