"""Session-level helpers: where shared intermediate data lives."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    When the session does not name one, a folder under the warehouse
    directory is registered as the checkpoint directory, so lineage cuts and
    written tables land on the same storage as managed tables. The folder is
    also registered with the SparkContext so that ``checkpoint()`` can use it.
    On a cluster a warehouse folder on a machine's own disk isn't shared, so
    the session must then name a folder itself.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("/", "file:")) and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = warehouse.rstrip("/") + "/_marlin_checkpoints"
        spark.conf.set("spark.checkpoint.dir", d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/marlin/{job}/{uuid.uuid4().hex}"


def write_table(df, path: str, mode: str = "overwrite", partition_by=None):
    """Write ``df`` as Parquet and return it read back, which cuts lineage."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
