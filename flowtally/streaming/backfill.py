"""Batch backfill of windowed word counts from captured lines."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.utc import HOUR, from_micros, period_start, to_micros
from flowtally.sources.stored import HourlyTable
from flowtally.streaming.feeds import ARRIVAL
from flowtally.streaming.windows import windowed_word_count


class WindowCounts:
    """A table of word counts per 5-second window, partitioned by UTC hour."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "window_hour TIMESTAMP, window_start TIMESTAMP, word STRING, count BIGINT"
        )
        self._table = HourlyTable(spark, path, schema, "window_start")

    def rebuild(self, lines: DataFrame, hours: Iterable[datetime]) -> None:
        """Recompute and overwrite the given hourly partitions, leaving the others unchanged."""
        hours = sorted(set(hours))
        if any(
            hour.tzinfo is None or hour.timestamp() % HOUR.total_seconds()
            for hour in hours
        ):
            raise ValueError(
                "each hour must be the start of a UTC hour, with a time zone"
            )
        if not hours:
            return
        # The range predicate is pushed down to the Parquet reader, which skips files outside it.
        in_range = (F.col(ARRIVAL) >= hours[0]) & (F.col(ARRIVAL) < hours[-1] + HOUR)
        is_requested = _hour_micros().isin([to_micros(hour) for hour in hours])
        counts = windowed_word_count(lines.where(in_range & is_requested)).select(
            period_start("window_start", HOUR).alias("window_hour"),
            "window_start",
            "word",
            "count",
        )
        self._table.replace(hours, counts)

    def read(self) -> DataFrame:
        """Read the current counts for all hours."""
        return self._table.read()


def list_arrival_hours(lines: DataFrame) -> list[datetime]:
    """Return the distinct UTC hours in which lines arrived, in ascending order."""
    hours = lines.select(_hour_micros()).distinct()
    return sorted(from_micros(micros) for (micros,) in hours.collect())


def _hour_micros() -> Column:
    return F.unix_micros(period_start(ARRIVAL, HOUR))
