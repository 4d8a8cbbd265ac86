"""Where jobs keep intermediate and published tables.

Every lineage cut and every stored table lives under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Without that setting a private
folder is created if Spark runs on this machine alone; on a cluster it would
scatter the tables over the executors' own disks, so there the setting is needed.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up once per session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[[^]]*\])?", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="wardstone-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under the shared root."""
    return f"{shared_root(spark)}/wardstone-work/{name}-{uuid.uuid4().hex[:12]}"


def write_and_read(df, name: str = "cut"):
    """Cuts lineage by writing ``df`` as Parquet under the shared root and reading it back.

    Unlike an RDD checkpoint this computes the plan once, and the read-back
    carries exact file sizes, which lets the planner broadcast small results.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
