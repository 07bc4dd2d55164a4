"""Micro-batch sizing and the Spark configuration that is fixed when a streaming query starts."""

from pyspark.sql import SparkSession

from flowtally.session import (
    SHUFFLE_PARTITIONS,
    is_conf_set,
    shared_heap_bytes,
    shuffle_partitions,
)
from flowtally.sources.files import Folder

_BATCH_BYTES_PER_CORE = 32 * 2**20

# Local mode keeps state on the heap, which is twice as fast. Each byte of compressed input expands
# to about 12 bytes of window state, which should use at most a fifth of the heap.
_HEAP_PER_BATCH_BYTE = 64

_REQUIRED_CONFIG = {
    # Close windows without waiting for new data, but only once every watermark has passed them.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Merge sessions within each partition before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changelog.
_CLUSTER_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Retain one state version; otherwise emitted windows stay in memory until after the next batch.
_LOCAL_MODE_CONFIG = {"spark.sql.streaming.maxBatchesToRetainInMemory": "1"}

# On a mounted disk, Spark's default checkpoint manager spawns a process for every file rename.
_MOUNTED_DISK_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of input bytes to read per micro-batch."""
    core_based_limit = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    heap_bytes = shared_heap_bytes(spark)
    return (
        core_based_limit
        if heap_bytes is None
        else min(core_based_limit, heap_bytes // _HEAP_PER_BATCH_BYTE)
    )


def trigger_interval(checkpoint_dir: Folder) -> str:
    """Return the input polling interval. By default, Spark lists a directory 100 times a second."""
    return "0 seconds" if checkpoint_dir.is_mounted else "1 second"


def stream_settings(spark: SparkSession, checkpoint_dir: Folder) -> dict[str, str]:
    """Return the settings required for correctness, plus tuning defaults for unset session keys."""
    defaults = {SHUFFLE_PARTITIONS: str(shuffle_partitions(spark))}
    defaults |= (
        _CLUSTER_CONFIG if shared_heap_bytes(spark) is None else _LOCAL_MODE_CONFIG
    )
    if checkpoint_dir.is_mounted:
        defaults |= _MOUNTED_DISK_CONFIG
    return {
        key: value for key, value in defaults.items() if not is_conf_set(spark, key)
    } | _REQUIRED_CONFIG
