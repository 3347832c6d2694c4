"""Spark session defaults and the shared work location.

Every job that writes (vault syncs, loads, publications, upserts, streams)
writes below one root: the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage
(HDFS, object store), so lineage cuts and job outputs survive the loss of
an executor. Only a local-mode session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: Rows that a task of a sized shuffle gets.
TASK_ROWS = 1_000_000


def build_session(app_name: str = "saltveil", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on.

    AQE re-plans joins at runtime (broadcast conversion, skew splitting,
    partition coalescing); ANSI mode makes casts fail instead of nulling a
    value that does not fit; timestamps are read and written in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Target shuffle partition size after AQE coalescing: large enough that
        # a 100 TB job does not schedule millions of tiny tasks, small enough
        # to sort and aggregate in executor memory.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (every order id seen, for exact late-row counts) lives
        # in RocksDB on local disk, not on the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


@contextmanager
def sized_shuffles(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this context, shuffles of up to ``rows`` rows give each task about TASK_ROWS of them.

    A fixed number of partitions would let the memory of a task grow with the table, and so would
    joining small partitions by their compressed size. Afterwards the session's own settings hold again.
    """
    parts, joined = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    before = {key: spark.conf.get(key) for key in (parts, joined)}
    if rows > TASK_ROWS:
        spark.conf.set(parts, max(int(before[parts]), -(-rows // TASK_ROWS)))
        spark.conf.set(joined, "false")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, registering it with the context.

    The setting is read from the session. Only when it is unset and the
    master is local is a private temporary folder created and used.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage "
                "that every executor can reach")
        root = tempfile.mkdtemp(prefix="saltveil-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared root."""
    return f"{ensure_checkpoint_dir(spark)}/saltveil/{job}/{uuid.uuid4().hex}"
