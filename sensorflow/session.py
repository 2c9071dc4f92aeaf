"""Session settings and the shared work folder.

Stateful streams, checkpoints and materialised intermediates live under the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage, so it is read from the session.  Only a local session with no
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC so epoch conversions are exact, adaptive
# execution for runtime re-planning and skew splitting, Arrow for pandas work.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app: str = "sensorflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the package's base settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(BASE_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        settings[CHECKPOINT_CONF] = checkpoint_dir
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime-changeable base settings on an existing session."""
    for key, value in BASE_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of a running session stay as they are
            pass


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ensure_state_store(spark: SparkSession) -> None:
    """Stateful processors (``transformWithStateInPandas``) need the RocksDB
    state store; select it when the session still has the default."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised intermediates.

    Read from ``spark.checkpoint.dir``.  A local session without the setting
    gets a new folder under the system temp dir; a cluster session without it
    is an error, because a machine-local folder would not survive a lost
    executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="sensorflow-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ship_package(spark: SparkSession) -> None:
    """Make this package's code travel with the Python functions it sends to
    workers.

    Operators that run pandas code in tasks (and stateful stream processors,
    whose classes are also loaded by a driver-side runner) use
    functions and classes of this package.  Registering its modules for
    pickling by value sends that code along, so workers need no installed
    copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    for name, module in list(sys.modules.items()):
        if (name == "sensorflow" or name.startswith("sensorflow.")) and module is not None:
            try:
                cloudpickle.register_pickle_by_value(module)
            except ValueError:
                pass
