"""Spark runtime helpers for shared scratch space, checkpointing, partitioning and concurrent actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# Input size range worth repartitioning: smaller inputs don't justify a shuffle, and larger ones have enough splits.
_SPREAD_MIN_BYTES = 512 * 1024
_SPREAD_MAX_BYTES_PER_CORE = 32 * 1024 * 1024
# Target rows per range partition. This many narrow rows can be grouped and sorted in a few hundred MB.
_ROWS_PER_RANGE = 500_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory and then, in local mode only, to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="grainsight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def folder_or_new(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder`` if given, otherwise a new unique path under the shared directory."""
    return (
        str(folder)
        if folder
        else f"{get_shared_dir(spark)}/grainsight/{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` with :func:`materialize` and evaluate ``agg_expr`` over all rows in the same pass."""
    metric_name = f"total_{uuid.uuid4().hex}"
    observed = df.observe(metric_name, agg_expr.alias(metric_name))
    checkpointed = materialize(observed)
    # Read the metric directly: an ``Observation`` would block on a listener event, which a busy session may drop.
    return checkpointed, observed._jdf.queryExecution().observedMetrics().apply(
        metric_name
    ).get(0)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the inputs of ``df``. Spark reports unknown sizes as very large values."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    A table with one file per row concentrates a lot of work in few splits. Tiny and large inputs are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        _SPREAD_MIN_BYTES
        <= estimate_input_bytes(df)
        <= num_cores * _SPREAD_MAX_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if should_repartition else df


def range_partition(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition ``df`` by ``keys`` into enough partitions for each task to group its rows without spilling.

    Grouping by these keys then needs no further shuffle. ``df`` is evaluated more than once.
    """
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(
        max(min_partitions, -(-df.count() // _ROWS_PER_RANGE)), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle.

    Returns their results in order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def portable(function: Callable) -> Callable:
    """Register a function's module to be pickled by value, so it runs on executors without this package.

    Helpers from the same module are serialized with the function instead of being imported on the executor.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
