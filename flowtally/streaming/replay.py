"""Replay captured data through streaming jobs, using `arrived_at` as simulated processing time."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.utc import from_micros, to_micros
from flowtally.sources.files import Folder
from flowtally.sources.parts import write_partitioned_copy
from flowtally.sources.scratch import TemporaryFolder
from flowtally.streaming.feeds import ARRIVAL, END_OF_INPUT, DropFolder, Feed
from flowtally.streaming.sinks import StreamHandle, stopping
from flowtally.streaming.tuning import batch_bytes


@contextmanager
def replaying(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    min_slices: int = 1,
    cuts: Sequence[datetime] = (),
    state_weight: float = 1,
) -> Iterator["Replay"]:
    """Prepare an unordered Parquet table for replay in arrival order.

    The table is partitioned by time into at least `min_slices` slices of roughly one micro-batch,
    with `cuts` as additional inclusive upper bounds. The watermark advances after every slice, so
    state stays as small as on a live stream. The slices are a temporary copy that is deleted on
    exit; a single slice is read in place.

    `state_weight` is the state size per input row relative to a tumbling word count. Use a higher
    value for overlapping windows, or 0 if state does not grow with the input and needs no slicing.
    """
    capture = spark.read.schema(schema).parquet(path)
    n_slices = math.ceil(state_weight * Folder(spark, path).size() / batch_bytes(spark))
    cuts = sorted({*cuts, *_even_cuts(capture, max(n_slices, min_slices))})
    with TemporaryFolder(spark, "replay") as temp_dir:
        source_path = path
        if cuts:
            sliced = with_slice_number(capture, cuts)
            write_partitioned_copy(
                sliced, "slice", f"{temp_dir.path}/waiting", n_values=len(cuts) + 1
            )
            temp_dir.make("delivered")
            source_path = f"{temp_dir.path}/delivered"
        yield Replay(
            DropFolder(spark, source_path, schema, f"{temp_dir.path}/marks"),
            temp_dir,
            cuts,
        )


class Replay:
    """Replays captured data by moving its time slices into a `DropFolder` in order."""

    def __init__(
        self, folder: DropFolder, temp_dir: TemporaryFolder, cuts: Sequence[datetime]
    ):
        self.folder = folder
        self.cuts = cuts
        self._work = temp_dir
        self._pending = list(enumerate([*cuts, END_OF_INPUT]))

    @property
    def midway(self) -> datetime:
        """The middle slice boundary, or `END_OF_INPUT` if there is only one slice."""
        return self.cuts[len(self.cuts) // 2] if self.cuts else END_OF_INPUT

    def feed(self) -> Feed:
        """Create a feed of the captured data."""
        return self.folder.feed()

    def deliveries(self, until: datetime = END_OF_INPUT) -> Iterator[datetime]:
        """Publish pending slices that end at or before `until`, yielding each end timestamp."""
        while self._pending and self._pending[0][1] <= until:
            slice_id, end = self._pending.pop(0)
            if self._work.exists(f"waiting/slice={slice_id}"):
                self._work.move(f"waiting/slice={slice_id}", f"delivered/{slice_id}")
            self.folder.mark(end)
            yield end

    def run(
        self, main: StreamHandle, *others: StreamHandle, until: datetime = END_OF_INPUT
    ) -> DataFrame:
        """Replay each slice into the running streams, stop them, and return the output of `main`.

        Exceptions from failed streams propagate to the caller.
        """
        streams = (main, *others)
        with stopping(*streams):
            for _ in self.deliveries(until):
                for stream in streams:
                    stream.catch_up()
            # Even with no pending slices, a restarted stream may still have a batch to retry.
            for stream in streams:
                stream.query.processAllAvailable()
        return main.read()


def with_slice_number(capture: DataFrame, cuts: Sequence[datetime]) -> DataFrame:
    """Add `slice`: the number of boundaries in the sorted `cuts` before the row's arrival time.

    Uses binary search on a constant array, so the plan grows by one lookup when `cuts` doubles.
    """
    boundaries = F.split(
        F.lit(",".join(str(to_micros(boundary)) for boundary in cuts)), ","
    )
    rows = capture.withColumn("slice", F.lit(0))
    slice_id = F.col("slice")
    for power in reversed(range(len(cuts).bit_length())):
        boundary = F.get(boundaries.cast("array<bigint>"), slice_id + (2**power - 1))
        is_after_boundary = F.coalesce(F.unix_micros(ARRIVAL) > boundary, F.lit(False))
        rows = rows.withColumn(
            "slice", slice_id + is_after_boundary.cast("int") * 2**power
        )
    return rows


def _even_cuts(capture: DataFrame, n_slices: int) -> list[datetime]:
    if n_slices <= 1:
        return []
    probabilities = [i / n_slices for i in range(1, n_slices)]
    quantiles = F.percentile_approx(
        F.unix_micros(ARRIVAL), probabilities, accuracy=20 * n_slices
    )
    return [
        from_micros(boundary) for boundary in capture.agg(quantiles).first()[0] or []
    ]
