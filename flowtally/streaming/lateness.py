"""Detect late data in event-time windows and compare watermark delays."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.streaming.feeds import ARRIVAL
from flowtally.streaming.windows import window_end


def is_late(event_time: Column | str, delay: timedelta = timedelta(0)) -> Column:
    """Check whether a line arrived at least `delay` after the end of its event-time window."""
    return F.col(ARRIVAL) >= window_end(event_time) + delay


def wait_profile(lines: DataFrame, delay_seconds: Iterable[int]) -> DataFrame:
    """Count late lines per `port` and watermark delay, ignoring lines with a null `sent_at`.

    A longer delay drops fewer lines, but adds that much latency to every window. All delays are
    evaluated in a single pass over the captured data.
    """
    late_counts = (
        F.struct(
            F.lit(seconds).alias("wait_seconds"),
            F.count_if(is_late("sent_at", timedelta(seconds=seconds))).alias("n_late"),
        )
        for seconds in delay_seconds
    )
    return (
        lines.where(F.col("sent_at").isNotNull())
        .groupBy("port")
        .agg(F.count("*").alias("n_lines"), F.array(*late_counts).alias("outcomes"))
        .select("port", "n_lines", F.inline("outcomes"))
        .withColumn("late_share", F.col("n_late") / F.col("n_lines"))
    )
