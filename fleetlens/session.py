"""Session helpers: UTC time, a shared scratch folder, and a local session for tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Trip times are UTC instants; hour and date buckets and epoch conversions must
    not depend on the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Executors can be lost at any time, so checkpoints, stream state and stored
    tables must live in storage that every node sees.  On a local session with no
    folder configured, a fresh temporary folder is created and registered (the
    situation of unit tests); on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster session"
            )
        configured = tempfile.mkdtemp(prefix="fleetlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of one job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "fleetlens",
                  driver_memory: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
    )
    if driver_memory or os.environ.get("FLEETLENS_DRIVER_MEMORY"):
        builder = builder.config("spark.driver.memory", driver_memory or os.environ["FLEETLENS_DRIVER_MEMORY"])
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return ensure_utc(spark)


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session for starting streaming queries with a chosen number of state partitions.

    A stateful stream keeps its shuffle partition count, and so its number of
    state stores, for the life of its checkpoint.  The child shares the
    SparkContext and checkpoint folder but has its own SQL settings, so the
    choice does not leak into the caller's batch work.  The default is the session's
    setting ``spark.fleetlens.statePartitions``, or 16; set it for the largest cluster
    that the stream will run on.
    """
    child = ensure_utc(spark.newSession())
    n = state_partitions or int(spark.conf.get("spark.fleetlens.statePartitions", "16"))
    child.conf.set("spark.sql.shuffle.partitions", str(n))
    # A busy key's sessions are merged where its events are read, before they meet in one task.
    child.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    return child
