"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "fieldsurvey") -> SparkSession:
    """A local session for tests and single-machine runs.

    Adaptive execution re-plans joins and coalesces small shuffle outputs at
    run time. The UI is off: nothing needs it and it would open a port.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _context(spark: SparkSession):
    # Sessions connected through Spark Connect have no SparkContext.
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is unset on a local session, a fresh folder is created
    and registered; a cluster session without the setting is an error, since
    a machine-local folder is not visible to every executor.
    """
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir() or configured
        return configured
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="fieldsurvey-ckpt-")
    if sc is not None:
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work folder for one job run."""
    root = checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under ``spark.checkpoint.dir``.

    Use it for an intermediate that several branches of a plan read: they then
    scan the stored rows instead of recomputing the joins that produced them,
    and a lost executor does not send the work back to the source tables.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
