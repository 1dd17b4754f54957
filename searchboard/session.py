"""Session settings and the shared work folder.

Jobs that keep state (stream checkpoints, result tables, materialised
intermediates) write under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage;
it is never replaced by a machine-local one. Only a local session without the
setting (a test or a laptop run) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROW_COUNT_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def build_local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("searchboard")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(STATE_STORE_CONF, DISK_STATE_STORE)
        .getOrCreate()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session names a state store.

    Spark's own default holds every remembered record id in the executors'
    memory, which a long stream fills. A stream takes its settings when it
    starts, and the session's are put back afterwards.
    """
    if spark.conf.get(STATE_STORE_CONF, None):
        yield
        return
    spark.conf.set(STATE_STORE_CONF, DISK_STATE_STORE)
    counted = spark.conf.get(ROW_COUNT_CONF, None)
    # Counting the rows of the state costs a second lookup for each id.
    spark.conf.set(ROW_COUNT_CONF, counted or "false")
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_CONF)
        if counted is None:
            spark.conf.unset(ROW_COUNT_CONF)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if it is missing.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a new temporary folder; any other session
    without one is an error, since state must survive the loss of a machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF} to a shared folder before running stateful jobs."
            )
        root = tempfile.mkdtemp(prefix="searchboard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named path for one run of a job, under the checkpoint root; Spark creates it on the first write."""
    return f"{checkpoint_root(spark).rstrip('/')}/searchboard/{name}-{uuid.uuid4().hex[:12]}"
