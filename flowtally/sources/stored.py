"""Parquet tables maintained through incremental loads."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.utc import hour_label, format_hour_label, utc_day
from flowtally.sources.collection import as_struct
from flowtally.sources.files import Folder
from flowtally.sources.parts import (
    PartFolder,
    validate_part_name,
    write_partitioned_copy,
    partitioned_writer,
    read_folders,
)
from flowtally.sources.scratch import TemporaryFolder

_LOAD_NUMBER = "_load_number"


def newest(column: str) -> Column:
    """Select the value from the latest load, for use as a last-write-wins merge rule."""
    return F.max_by(column, _LOAD_NUMBER)


class _Version(NamedTuple):
    """A part containing the merged loads `first` through `last`; `load` is the last load's ID."""

    last: int
    first: int
    load: str

    @classmethod
    def parse(cls, name: str) -> "_Version":
        last, first, load_id = name.split("-", 2)
        return cls(int(last), int(first), load_id)

    @property
    def name(self) -> str:
        return f"{self.last:010d}-{self.first:010d}-{self.load}"

    @property
    def n_loads(self) -> int:
        return self.last - self.first + 1


class KeyedTable:
    """A table with one row per key, into which each load ID is upserted exactly once.

    `merge_rules` maps each value column to an aggregate, such as `F.sum` or `newest`; the other
    columns form the key. Rows that fail the `keep` predicate after a merge are deleted.

    By default, a merge rewrites the whole table, which suits daily loads. With `small_loads`, it
    compacts only the most recent loads, and the remaining parts are merged on read. After n loads,
    both the part count and the writes per row are at most log2(n) + 1, so a streaming job avoids
    a full table rewrite in every micro-batch.

    A load is committed once its numbered manifest in `_log` lists the table's current parts, so
    neither merges nor reads need to list the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_rules: Mapping[str, Callable[[str], Column]],
        *,
        keep: Column | None = None,
        small_loads: bool = False,
    ):
        if small_loads and keep is not None:
            raise ValueError(
                "rows can be deleted only when every load rewrites the table"
            )
        self.path = path
        self._parts = PartFolder(spark, path)
        self._log = Folder(spark, f"{path}/_log")
        self._n_loads = 0
        self._schema = as_struct(schema)
        self._rules = merge_rules
        self._keep = keep
        self._small_loads = small_loads

    def has(self, load_id: str) -> bool:
        """Return whether a load has been committed."""
        return self._is_merged(load_id, self._current_versions())

    def merge(
        self, load_id: str, changes: DataFrame, *, unique_keys: bool = False
    ) -> None:
        """Upsert `changes` into the table. Replaying a committed load is a no-op.

        Duplicate keys in `changes` are aggregated by the same merge rules, in the same shuffle.
        Set `unique_keys` if there are no duplicates to skip the shuffle when no part is rewritten.
        """
        validate_part_name(load_id)
        current = self._current_versions()
        if self._is_merged(load_id, current):
            return
        load_number = current[0].last + 1 if current else 1
        version = _Version(load_number, load_number, load_id)
        dfs = [changes.to(self._schema).withColumn(_LOAD_NUMBER, F.lit(load_number))]
        for existing in current:
            if self._small_loads and existing.n_loads > version.n_loads:
                break
            version = version._replace(first=existing.first)
            dfs.append(self._layer(existing))
        skip_aggregation = unique_keys and len(dfs) == 1
        rows = dfs[0].drop(_LOAD_NUMBER) if skip_aggregation else self._merged(dfs)
        self._parts.add_rows(version.name, rows)
        # The latest manifest records its own load as committed. Earlier loads are tracked by markers.
        if current:
            self._log.make(f"merged/{current[0].load}")
        parts = [
            version,
            *(existing for existing in current if existing.last < version.first),
        ]
        self._log.publish(str(load_number), " ".join(part.name for part in parts))

    def read(self) -> DataFrame:
        """Return a snapshot of the current table that is unaffected by later loads."""
        current = self._current_versions()
        if len(current) > 1:
            return self._merged([self._layer(version) for version in current])
        return self._parts.read(self._schema, [version.name for version in current])

    def superseded(self) -> list[str]:
        """Return superseded part directories. Delete them only after existing readers finish."""
        current = self._current_versions()
        versions = map(_Version.parse, self._parts.started())
        stale_versions = (
            v for v in versions if v.last <= self._n_loads and v not in current
        )
        return [f"{self.path}/{version.name}" for version in stale_versions]

    def _is_merged(self, load_id: str, current: list[_Version]) -> bool:
        return bool(current) and (
            current[0].load == load_id or self._log.exists(f"merged/{load_id}")
        )

    def _current_versions(self) -> list[_Version]:
        """Return the latest manifest's parts, newest first. They cover each load exactly once."""
        stride = 1
        while stride:
            if self._log.exists(str(self._n_loads + stride)):
                self._n_loads, stride = self._n_loads + stride, 2 * stride
            else:
                stride //= 2
        manifest = self._log.read(str(self._n_loads)).decode() if self._n_loads else ""
        return list(map(_Version.parse, manifest.split()))

    def _layer(self, version: _Version) -> DataFrame:
        rows = self._parts.read(self._schema, [version.name])
        return rows.withColumn(_LOAD_NUMBER, F.lit(version.last))

    def _merged(self, dfs: list[DataFrame]) -> DataFrame:
        key_columns = [name for name in self._schema.names if name not in self._rules]
        agg_exprs = [rule(name).alias(name) for name, rule in self._rules.items()]
        merged_df = (
            reduce(DataFrame.unionByName, dfs).groupBy(*key_columns).agg(*agg_exprs)
        )
        return (merged_df if self._keep is None else merged_df.where(self._keep)).to(
            self._schema
        )


class HourlyTable:
    """A table partitioned by UTC hour, in which each run atomically replaces a set of partitions.

    Each run writes its own `hour=...` directories, and each partition is read from the latest
    committed run that contains it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self._spark = spark
        self._runs = PartFolder(spark, path)
        self._schema = schema
        self._time_column = time_column

    def replace(self, hours: Iterable[datetime], rows: DataFrame) -> None:
        """Overwrite the partitions for `hours` with `rows`. Hours without rows become empty."""
        run_id = f"{max(map(int, self._runs.started()), default=0) + 1:010d}"
        partitions = [f"hour={format_hour_label(hour)}" for hour in hours]
        hourly_df = rows.withColumn("hour", hour_label(self._time_column))
        self._runs.add(
            run_id,
            partitioned_writer(hourly_df, "hour", len(partitions)),
            subfolders=partitions,
        )

    def read(self) -> DataFrame:
        """Read the latest committed version of every hourly partition."""
        latest_paths = {}
        for run in self._runs.locations():
            latest_paths.update(
                {hour: f"{run}/{hour}" for hour in Folder(self._spark, run).entries()}
            )
        return read_folders(self._spark, latest_paths.values(), self._schema)


@contextmanager
def daily_loads(
    rows: DataFrame, time_column: str
) -> Iterator[list[tuple[date, DataFrame]]]:
    """Partition a backlog by UTC day in one pass, so each load reads only its own partition.

    The loads read from a staging copy that is deleted when the block exits.
    """
    spark = rows.sparkSession
    with TemporaryFolder(spark, "daily-loads") as staging_dir:
        dated_df = rows.withColumn("load_day", utc_day(time_column))
        write_partitioned_copy(dated_df, "load_day", f"{staging_dir.path}/days")
        yield [
            (
                date.fromisoformat(partition.removeprefix("load_day=")),
                read_folders(
                    spark, [f"{staging_dir.path}/days/{partition}"], rows.schema
                ),
            )
            for partition in staging_dir.entries("days")
        ]
