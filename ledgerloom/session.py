"""Session settings the jobs rely on, and where they keep their tables.

Every job pins the session time zone to UTC: the change log stores zoned
timestamps, the account model stores wall-clock ones, and the two only line
up when Spark reads both in UTC.

Jobs that write tables keep them under the shared folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be set by whoever
runs the job; it is never replaced by a machine-local folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so dates and epochs are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from the session.

    A cluster session must name it in ``spark.checkpoint.dir``.  Only a
    local session (one machine, so every executor sees its disk) that names
    none gets a fresh temporary folder of its own."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="ledgerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/ledgerloom/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def prepare(spark: SparkSession) -> None:
    """Settings every job needs: UTC, and a checkpoint folder for lineage cuts."""
    use_utc(spark)
    shared_root(spark)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and read
    it back: later steps that read it more than once do not recompute it,
    and a lost executor recomputes nothing before this point.

    Unlike ``DataFrame.checkpoint`` on an uncached frame, the rows are
    computed once."""
    path = new_workspace(df.sparkSession, f"cut-{label}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
