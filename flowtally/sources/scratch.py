"""Scratch storage for intermediate results that must survive executor loss.

All data is written to new, randomly named directories under the shared directory set by
`spark.checkpoint.dir`. These directories are the only paths the library ever deletes.
"""

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowtally.session import is_local, settings
from flowtally.sources.files import Folder

logger = logging.getLogger(__name__)

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _ThreadLocalScopes(threading.local):
    """Thread-local stack of open scratch scopes. Scopes are omitted when pickled for a task."""

    def __init__(self):
        self.open: list[ExitStack] = []

    def __reduce__(self) -> tuple:
        return threading.local, ()


_scopes = _ThreadLocalScopes()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory. It is not cleaned up automatically."""
    return f"{_ensure_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(
    spark: SparkSession, output_path: str | None, prefix: str
) -> str:
    """Return `output_path` if provided; otherwise log and return a new scratch path."""
    if output_path is not None:
        return output_path
    path = scratch_path(spark, prefix)
    logger.warning(
        "No path was given for the %s; saving to %s.", prefix.replace("-", " "), path
    )
    return path


class TemporaryFolder(Folder):
    """A temporary directory, deleted when its `with` block exits or else at application exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, scratch_path(spark, prefix))
        self.make()
        self._system.deleteOnExit(self._at(""))

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        recursive = True
        if self._system.delete(self._at(""), recursive):
            self._system.cancelDeleteOnExit(self._at(""))


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with an eager, reliable checkpoint."""
    _ensure_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to Parquet for reuse, enabling column pruning and accurate size statistics.

    The table is deleted when the enclosing `scratch_scope` exits, or else at application exit.
    """
    folder = TemporaryFolder(rows.sparkSession, "table")
    if _scopes.open:
        _scopes.open[-1].enter_context(folder)
    return _write_and_read_back(rows, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread materialized within the block.

    DataFrames returned by operators may depend on those tables, so save them inside the block.
    """
    with ExitStack() as scope:
        _scopes.open.append(scope)
        scope.callback(_scopes.open.pop)
        yield


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows for the duration of a block. The table must not be read after it exits."""
    with TemporaryFolder(rows.sparkSession, "table") as folder:
        yield _write_and_read_back(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for repeated reads within a block. An existing cache is left in place."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder.path}/rows"
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _ensure_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch root, setting the checkpoint directory if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="flowtally-"))
    return f"{(configured_dir or sc.getCheckpointDir()).rstrip('/')}/{sc.applicationId}"
