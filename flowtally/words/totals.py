"""Persisted word totals for a landing directory, updated incrementally with each load.

A load is a DataFrame of deliveries: `delivery_id`, `file_path`, `landed_at` and `file_text`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.text import replace_line_breaks, words
from flowtally.functions.utc import utc_day
from flowtally.operators.keyed import with_unit_count
from flowtally.operators.side_input import BLOCK_ROWS
from flowtally.sources.collection import as_struct
from flowtally.sources.parts import PartFolder
from flowtally.sources.stored import KeyedTable
from flowtally.words.counting import tokenize


class WordTotals:
    """Totals over all deliveries, with the first and last day on which each word landed."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "word STRING, count BIGINT, first_day DATE, last_day DATE",
            {"count": F.sum, "first_day": F.min, "last_day": F.max},
        )

    def add(self, load_id: str, deliveries: DataFrame) -> None:
        """Merge a load's word counts into the totals. Idempotent, even after an interruption."""
        arrival_date = utc_day("landed_at")
        texts = deliveries.select(
            replace_line_breaks("file_text").alias("line_text"),
            arrival_date.alias("first_day"),
            arrival_date.alias("last_day"),
        )
        self._table.merge(load_id, with_unit_count(tokenize(texts)))

    def read(self) -> DataFrame:
        """Return the stored totals."""
        return self._table.read()

    def superseded(self) -> list[str]:
        """Return the directories of old totals that no future load or read needs."""
        return self._table.superseded()


class CurrentWordTotals:
    """Word totals over the current version of each path, supporting file updates and deletes.

    A path's current version is its latest delivery, and null text is a tombstone. Each load's texts
    are stored once. A narrow journal records the versions the load adds (sign 1) and retracts
    (sign -1), each with a reference to its stored text. Totals are aggregated from the journal, so
    they can recover from a failure at any point, and loads may arrive out of order. Earlier texts
    are read only from loads that contain a retracted version.
    """

    _VERSION = "file_path STRING, landed_at TIMESTAMP, delivery_id BIGINT, load STRING, row_no BIGINT"
    _TEXTS, _JOURNAL = f"{_VERSION}, file_text STRING", f"{_VERSION}, sign INT"

    def __init__(self, spark: SparkSession, path: str):
        self._texts = PartFolder(spark, f"{path}/texts")
        self._journal = PartFolder(spark, f"{path}/journal")
        self._table = KeyedTable(
            spark,
            f"{path}/totals",
            "word STRING, count BIGINT, n_files BIGINT",
            {"count": F.sum, "n_files": F.sum},
            keep=(F.col("count") != 0) | (F.col("n_files") != 0),
        )

    def add(self, load_id: str, deliveries: DataFrame) -> None:
        """Apply a load to the totals. Idempotent, even after an interruption."""
        key_columns = {
            "load": F.lit(load_id),
            "row_no": F.monotonically_increasing_id(),
        }
        self._texts.add_rows(
            load_id, deliveries.withColumns(key_columns).to(as_struct(self._TEXTS))
        )
        if not self._journal.location(load_id):
            self._journal.add_rows(load_id, self._journal_entries(load_id))
        for part_name in self._journal.started():
            if not self._table.has(part_name) and self._journal.location(part_name):
                self._table.merge(
                    part_name, _compute_count_deltas(self._signed_texts(part_name))
                )

    def read(self) -> DataFrame:
        """Return each word's total `count` and the number of paths containing it (`n_files`)."""
        return self._table.read()

    def superseded(self) -> list[str]:
        """Return the directories of old totals that no future load or read needs."""
        return self._table.superseded()

    def _signed_texts(self, load_id: str) -> DataFrame:
        entries = self._journal.read(self._JOURNAL, [load_id]).select(
            "load", "row_no", "sign"
        )
        counts_by_load = dict(entries.groupBy("load").count().collect())
        if sum(counts_by_load.values()) <= BLOCK_ROWS:
            entries = F.broadcast(entries)
        return self._texts.read(self._TEXTS, counts_by_load).join(
            entries, ["load", "row_no"]
        )

    def _journal_entries(self, load_id: str) -> DataFrame:
        deliveries = self._texts.read(self._VERSION, [load_id])
        previous_versions = (
            self._journal.read(self._JOURNAL)
            .where(F.col("sign") == 1)
            .join(deliveries.select("file_path").distinct(), "file_path", "left_semi")
        )
        # Structs compare field by field, so the maximum is the current version.
        version = F.struct("landed_at", "delivery_id", "load", "row_no")
        incoming = F.col("offered")
        existing = F.col("held")
        changes = F.array(
            incoming.withField("sign", F.lit(1)), existing.withField("sign", F.lit(-1))
        )
        return (
            deliveries.unionByName(previous_versions, allowMissingColumns=True)
            .groupBy("file_path")
            .agg(
                F.max(F.when(F.col("sign").isNull(), version)).alias("offered"),
                F.max(F.when(F.col("sign").isNotNull(), version)).alias("held"),
            )
            .where(existing.isNull() | (incoming > existing))
            .select("file_path", F.inline(changes))
            .where(F.col("sign").isNotNull())
        )


def _compute_count_deltas(entries: DataFrame) -> DataFrame:
    """Return a `count` delta per occurrence and an `n_files` delta per distinct word in each file."""
    return (
        entries.select("sign", words(replace_line_breaks("file_text")).alias("words"))
        .selectExpr("stack(2, words, sign, 0, array_distinct(words), 0, sign)")
        .toDF("words", "count", "n_files")
        .select(F.explode("words").alias("word"), "count", "n_files")
    )
