"""Session settings and the shared working folder used by jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting and partition coalescing, Arrow for pandas batches, and
# the RocksDB state store, which keeps large streaming state (every ChangeID
# or CallID seen, for exact de-duplication however late a copy comes) on
# local disk instead of executor memory.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "forecourt",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Named in the session settings only: make reliable checkpoints use it too.
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that write snapshots, copies, staged tables or stream checkpoints put
    them under this folder. On a cluster it must be set by the deployment; a
    local session without one gets a fresh folder of its own.
    """
    current = _conf_checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder "
            "shared by every executor")
    folder = tempfile.mkdtemp(prefix="forecourt-")
    spark.sparkContext.setCheckpointDir(folder)
    return _conf_checkpoint_dir(spark).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/forecourt/{job}/run-{uuid.uuid4().hex[:12]}"
