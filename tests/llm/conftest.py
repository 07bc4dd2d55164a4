"""Fixtures that provide small corpora for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import get_data_dir
from tests.llm.corpora import Corpus, make_edge_case_documents


@pytest.fixture
def docs(table):
    """Return a factory that builds a documents DataFrame from strings, with 0-based IDs."""
    return lambda *texts: table("doc_id BIGINT, text STRING", enumerate(texts))


@pytest.fixture
def numbered(table):
    """Return a factory that builds a documents DataFrame from `(doc_id, text)` pairs."""
    return lambda rows: table("doc_id BIGINT, text STRING", rows)


@pytest.fixture(scope="session", params=["sf0.001", "odd rows", "no rows"])
def corpus(request, tmp_path_factory):
    """Return a `Corpus` with a data directory and the `(doc_id, text)` pairs of its documents."""
    if request.param.startswith("sf"):
        data_dir = get_data_dir(request.param)
        documents = pq.read_table(f"{data_dir}/documents.parquet")
        return Corpus(
            data_dir,
            list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist())),
        )
    rows = make_edge_case_documents() if request.param == "odd rows" else []
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    # Add columns whose names collide with the operators' internal columns.
    colliding_names = (
        "doc doc_key words digest rank place kept failures count length fingerprint a.b"
    )
    columns |= {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in colliding_names.split()
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    return Corpus(str(data_dir), rows)
