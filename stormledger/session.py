"""SparkSession setup, the library's three tuning settings, and the shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.stormledger.broadcastBytes"
SINGLE_TASK_BYTES = "spark.stormledger.singleTaskBytes"
HOT_KEY_ROWS = "spark.stormledger.hotKeyRows"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join when every partition is within this size, to avoid sorting long ids.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the message count, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for the library's jobs. Omit `master` under `spark-submit`.

    Both `settings` and the cluster configuration take precedence over the SQL defaults.
    """
    builder = SparkSession.builder.appName("stormledger").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in _SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _SQL_DEFAULTS[key])
    return spark


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def single_task_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size to rank or aggregate in one task (default: 1/8 of a typical split)."""
    return int(spark.conf.get(SINGLE_TASK_BYTES, str(16 * 2**20)))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the join input or output row count at which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` directory, registering it for `DataFrame.checkpoint` if needed.

    The setting is optional only in local mode, which falls back to a temporary directory that cluster executors
    could not share. The temporary directory is deleted on process exit; a configured one never is.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stormledger-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/stormledger-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in the order of `actions`. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
