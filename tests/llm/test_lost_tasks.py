"""Tests that reports are unchanged when every document-reading task fails once and is retried."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from flowtally.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_documents


@pytest.mark.parametrize(
    "report",
    [
        queries.token_count_report,
        queries.repeated_passage_report,
        queries.packing_report,
        queries.near_duplicate_report,
        queries.exact_copy_report,
        queries.without_boilerplate,
        queries.license_report,
    ],
)
def test_shuffle_operators_are_deterministic_on_task_retry(
    spark, tmp_path, monkeypatch, report
):
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_documents()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    expected = report(spark, str(tmp_path)).collect()

    def fail_once_then_reorder(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            (tmp_path / "lost").touch()
            raise OSError("the executor is gone")
        yield from (batch[::-1] for batch in batches)

    source_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    flaky_df = source_df.mapInArrow(fail_once_then_reorder, source_df.schema)
    monkeypatch.setattr(queries, "read_documents", lambda *_: flaky_df)
    assert_same_rows(report(spark, str(tmp_path)), expected)
    assert (tmp_path / "lost").exists()
