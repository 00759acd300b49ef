"""Spark session setup and the shared directory for intermediate job data."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # HTML compresses about 15x, so each task should get far fewer bytes than usual.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A run generates more classes than the default cache holds, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoids several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_SPARK_CONF = {
    "spark.driver.memory": "8g",
    # A small young generation and page size encourage memory reuse and limit the footprint.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs, using the master set by ``spark-submit``.

    Job results do not depend on this tuning.
    """
    builder = SparkSession.builder.appName("homesift")
    return builder.config(map={**_SPARK_CONF, **(conf or {})}).getOrCreate()


def start_local_session(
    cores: int, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return start_session({**_LOCAL_SPARK_CONF, **parallelism_conf, **(conf or {})})


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's directory under ``spark.checkpoint.dir``, shared by all executors.

    If that setting is missing, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="homesift-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave cores idle.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
