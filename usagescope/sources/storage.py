"""Writing tables to shared storage, and the session's shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the session (`spark.checkpoint.dir`, or one already set on the context). A local session
    without either uses a folder under its SQL warehouse. On a cluster that folder may lie on one machine's
    own disk, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_usagescope_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder on shared storage for one run's written tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/usagescope/{purpose}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) of the Hadoop file API, which reaches every storage that Spark can write to."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = hadoop_path(spark, path)
    return fs.exists(found)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    fs, source = hadoop_path(spark, old)
    if not fs.rename(source, hadoop_path(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table stored at `path`, so rerunning a load adds nothing twice.

    The rows are written beside the table, which is switched only once they are complete: a load that fails
    leaves the old table in place. The old one stays as `<path>-replaced-<id>`; delete it when nobody reads it.
    """
    spark, path, run = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    df.write.parquet(f"{path}-new-{run}")
    if path_exists(spark, path):
        _rename(spark, path, f"{path}-replaced-{run}")
    _rename(spark, f"{path}-new-{run}", path)


def append_new_rows(df: DataFrame, path: str, key: str) -> int:
    """Append rows whose key is not stored yet; a replayed or restarted append adds nothing.

    Rows are de-duplicated on the key within the batch, then anti-joined against the keys already in
    the table. Only stored keys inside the batch's own key range are read: the range filter reaches
    the Parquet scan, which skips row groups by their min/max statistics, so when keys rise with
    arrival an append reads little of the stored table. Returns the number of rows appended.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    batch = df.dropDuplicates([key]).checkpoint(eager=True)
    if path_exists(spark, path):
        low, high = batch.agg(F.min(key), F.max(key)).first()
        if low is None:
            return 0
        stored_keys = spark.read.parquet(path).select(key).where(F.col(key).between(low, high))
        batch = batch.join(stored_keys, on=key, how="left_anti")
    batch = batch.checkpoint(eager=True)
    n = batch.count()
    if n:
        batch.write.mode("append").parquet(path)
    return n

