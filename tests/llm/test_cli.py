"""Tests for the CLI jobs that run corpus operators on Parquet tables."""

import pytest

from flowtally.llm import queries
from flowtally.llm.cli import main
from flowtally.llm.encoding_cache import tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose

TEXTS = prose(1, 30), "too short", prose(1, 30), prose(2, 25)


@pytest.fixture
def run(spark, docs, tmp_path):
    """Return a helper that runs a job on the documents or a prior output and reads the result."""
    docs(*TEXTS).write.parquet(str(tmp_path / "documents"))

    def run_job(job, after="documents", tokenizer=None):
        path_args = "--input", str(tmp_path / after), "--output", str(tmp_path / job)
        main(
            [
                job,
                *path_args,
                *(["--tokenizer", tokenizer_path(tokenizer)] if tokenizer else []),
            ]
        )
        return spark.read.parquet(str(tmp_path / job))

    return run_job


def test_pipeline_packs_raw_documents_into_sequences(run):
    run("filter-quality")
    run("drop-copies", after="filter-quality")
    (sequence,) = run("pack", "drop-copies", queries.PACKING_TOKENIZER).collect()
    assert sorted(sequence.doc_ids) == [0, 3]
    assert len(sequence.ids) == 4 * sequence.length


def test_ablate_rules_reads_persisted_ledger(run):
    run("measure-quality")
    assert_same_rows(
        run("ablate-rules", "measure-quality"), [("few_words", 1, 1, 2, 0)]
    )


def test_encode_decode_round_trip(run):
    run("encode", tokenizer=queries.PIECE_MODEL)
    assert_same_rows(run("decode", "encode", queries.PIECE_MODEL), enumerate(TEXTS))


def test_rejects_existing_output_path(run):
    run("scan-licenses")
    with pytest.raises(FileExistsError):
        run("scan-licenses")
