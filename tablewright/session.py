"""Session helpers: a sensible local session for tests and tools, and shared work folders.

Jobs never create their own session in library code; callers pass one in. Folders that a
job writes to (checkpoints, quarantines, staged tables) live under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, which is read from the session.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every session of the shop's jobs should carry.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def large_cluster_conf(input_bytes: int, executor_cores: int, executors: int,
                       max_partitions: int = 100_000) -> dict[str, str]:
    """Settings sized for a batch run over ``input_bytes`` of Parquet on a given cluster.

    Scan splits of 256 MiB keep the task count manageable at 100 TB (about 400,000 map
    tasks) while fitting in executor memory. Shuffles start with one partition per GiB of
    input - the shuffled data is usually a fraction of the input once columns are pruned
    and aggregates combined in each task - never fewer than three waves of the cluster's
    cores and never more than ``max_partitions``, since the driver tracks every map output of every
    partition. Adaptive execution then merges small partitions towards 256 MiB and splits
    skewed join partitions over 1 GiB.
    """
    cores = max(1, executor_cores * executors)
    partitions = min(max_partitions, max(3 * cores, input_bytes // 1024 ** 3))
    return {
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 ** 2),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 ** 2),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(64 * 1024 ** 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 ** 3),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 ** 2),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 ** 2),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str = "tablewright", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the shop's defaults; ``master`` and sizes are the caller's."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder shared by the cluster for checkpoints and job outputs, ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a raw table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def stream_path(base_dir: str, name: str) -> str:
    """The same table for a stream, which reads a file and a folder of part files alike.

    Spark's file stream takes a plain path for a folder of files; braces make it a pattern.
    """
    return os.path.join(base_dir, f"{{{name}}}.parquet")
