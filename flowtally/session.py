"""SparkSession setup. Every job can also run on a caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_DEFAULT_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column costs several JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, sizing shuffle partitions by core count unless already set."""
    builder = SparkSession.builder.appName("flowtally").config(
        map=_DEFAULT_CONFIG | dict(options or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS, shuffle_partitions(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether all tasks run on this machine."""
    return spark.sparkContext.master.startswith("local")


def shared_heap_bytes(spark: SparkSession) -> int | None:
    """Return the driver's maximum heap size, or None if executors run in separate JVMs."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        return None
    return getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()


def is_conf_set(spark: SparkSession, key: str) -> bool:
    """Return whether a config key is explicitly set rather than left at Spark's default."""
    return spark.conf.get(key, None) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or derive one from the core count if unset."""
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    n_cores = spark.sparkContext.defaultParallelism
    if is_conf_set(spark, SHUFFLE_PARTITIONS):
        return n_partitions
    return n_cores if is_local(spark) else max(n_partitions, 2 * n_cores)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
