"""Shared storage of a session.

Lineage cuts (`DataFrame.checkpoint`) go below the folder the cluster names in
spark.checkpoint.dir; the setting is read from the session, never set here (a
cluster names a shared folder, tests set their own). Jobs that write tables and
were given no location of their own write below the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the warehouse folder for the output of one run of one job."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/mailyard_runs/{purpose}-{uuid.uuid4().hex[:12]}"
