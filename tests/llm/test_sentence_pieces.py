"""Tests for the backtracking encoder and the decoder against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flowtally.llm import queries
from flowtally.llm.backtracking import BacktrackingEncoder
from flowtally.llm.encoding_cache import tokenizer_path
from flowtally.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpora import hex_digest, generate_fuzz_text


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


def test_report_matches_sentencepiece(spark, corpus, library):
    encoded = [(doc_id, library.encode(text)) for doc_id, text in corpus.filled]
    assert_same_rows(
        queries.sentence_piece_report(spark, corpus.folder),
        [
            (
                doc_id,
                len(ids),
                hex_digest(",".join(map(str, ids))),
                hex_digest(library.decode(ids)),
            )
            for doc_id, ids in encoded
        ],
    )


def test_encoding_edge_cases_matches_sentencepiece(model, library):
    rng = random.Random(0)
    texts = [generate_fuzz_text(seed, 10) for seed in range(3000)]
    texts += [
        f"{c * n}{suffix}"
        for c in " -=a."
        for n in range(70)
        for suffix in ("", "the", "\n")
    ]
    texts += [
        "".join(library.id_to_piece(rng.sample(range(32_000), 4))) for _ in range(5000)
    ]
    texts += [text.replace("▁", "") for text in texts[-5000:]]
    texts += library.id_to_piece(list(range(32_000)))
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist(), strict=True):
        assert ids == library.encode(text), ascii(text)


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    pieces = "<unk> <s> </s> ▁ ▁▁ ▁the in <0x20> <0xE2> <0x96> <0x81> <0xC3> <0xA9> <0xF0> <0xED>"
    candidate_ids = library.piece_to_id(pieces.split())
    id_lists = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(20_000)]
    for ids, text in zip(id_lists, model.decode(pa.array(id_lists)), strict=True):
        assert text == library.decode(ids), library.id_to_piece(ids)


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(-4, 0)),
    st.text("ab", max_size=30),
)
def test_backtracking_matches_bpe_merging_for_any_vocabulary(merges, text):
    scores = merges | {"a": -9, "b": -9}
    pieces = list(scores)
    encoder = BacktrackingEncoder({piece: n for n, piece in enumerate(pieces)}, scores)
    assert [pieces[token] for token in encoder.encode(text)] == encoder.merge(text)


def test_dataframe_encode_decode_round_trip(docs, table, path):
    texts = ["", " two  spaces ", "naïve 🙂\n\x00", "漢字"]
    assert_same_rows(
        decode_pieces(encode_pieces(docs(*texts), path), path), enumerate(texts)
    )
    null_ids_df = table("doc_id BIGINT, ids ARRAY<INT>", [(None, None)])
    assert_same_rows(decode_pieces(null_ids_df, path), [(None, "")])


@pytest.mark.parametrize("token", [None, -1, 32_000])
def test_decode_rejects_out_of_vocabulary_id(model, token):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        model.decode(pa.array([[5, token]]))
