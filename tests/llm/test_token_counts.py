"""Tests for pre-tokenization, caching and token counts against the `tokenizers` library."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flowtally.llm import queries
from flowtally.llm.batches import to_list_array
from flowtally.llm.encoding_cache import EncodingCache, tokenizer_path
from flowtally.llm.pretokens import PretokenEncoder
from flowtally.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    build_token_count_table,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_fuzz_text, prose


@pytest.fixture
def path():
    return tokenizer_path(queries.COUNTING_TOKENIZER)


def get_reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def test_report_matches_reference_tokenizer(spark, corpus, path):
    reference_ids = get_reference_token_ids(path, [text for _, text in corpus.filled])
    assert_same_rows(
        queries.token_count_report(spark, corpus.folder),
        [
            (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 1024)
            for (doc_id, text), token_ids in zip(corpus.filled, reference_ids)
        ],
    )


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_pretokenization_preserves_token_ids(name):
    characters = [chr(n) for n in (*range(0xD800), *range(0xE000, 0x11000))]
    texts = [f"a{c}, 1{c}a.{c}1 {c}  {c}'s" for c in characters]
    texts += [generate_fuzz_text(seed, 12) for seed in range(5000)]
    ids, offsets = PretokenEncoder(tokenizer_path(name)).encode(pa.array(texts))
    ids_per_text = np.split(ids, offsets[1:-1])
    for text, actual, expected in zip(
        texts, ids_per_text, get_reference_token_ids(tokenizer_path(name), texts)
    ):
        assert actual.tolist() == expected, ascii(text)


def test_splits_plain_text_into_individual_pretokens(path):
    pretokens, _ = PretokenEncoder(path).split(pa.array(["Café au lait, 25€!"]))
    assert pretokens.to_pylist() == ["Café", " au", " lait", ",", " 25", "€!"]


def test_count_table_lookup_matches_only_stored_keys():
    stored_keys = list(dict.fromkeys([*prose(1, 3000).split(), "a", "a\0", "q" * 15]))
    table = TokenCountTable(
        pa.array([*stored_keys, "q" * 16]), np.arange(len(stored_keys) + 1) % 16
    )
    assert table.look_up(pa.array(stored_keys)).tolist() == [
        n % 16 for n in range(len(stored_keys))
    ]
    missing_keys = [
        "a\0\0",
        "q" * 14,
        "q" * 16,
        "q" * 300,
        *(word + "x" for word in stored_keys),
    ]
    assert set(table.look_up(pa.array(missing_keys))) == {table.ABSENT}


@pytest.mark.parametrize("entries", [0, 1, 50])
def test_count_table_stores_frequent_pretokens_without_changing_counts(
    docs, path, entries
):
    texts = [prose(seed, 40) + " everywhere" * 3 for seed in range(30)]
    table = build_token_count_table(docs(*texts), path, entries)
    assert (table.look_up(pa.array([" everywhere"]))[0] == 1) == (entries > 0)
    assert_same_rows(
        count_tokens(docs(*texts), path, table).drop("n_bytes"),
        enumerate(map(len, get_reference_token_ids(path, texts))),
    )


def test_cache_retains_recently_used_entries_and_evicts_others():
    cache_misses = []

    def encode(piece):
        cache_misses.append(piece)
        return list(piece.encode())

    cache = EncodingCache(encode, generation_entries=2)
    for char in "bcdb":
        ids, offsets = cache.ids(pa.array(["a", char * 2, "a"]))
        assert (bytes(ids.tolist()).decode(), offsets.tolist()) == (
            f"a{char * 2}a",
            [0, 1, 3, 4],
        )
    assert cache_misses == ["a", "bb", "cc", "dd", "bb"]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_encoding_alphabetic_words_matches_reference_tokenizer(name):
    letters = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
    texts = [f"{letter} {letter}e a{letter}{letter}" for letter in letters]
    ids = to_list_array(*PretokenEncoder(tokenizer_path(name)).encode(pa.array(texts)))
    assert ids.to_pylist() == get_reference_token_ids(tokenizer_path(name), texts)


def test_rejects_unsupported_pretokenizer_config(path, tmp_path):
    config = json.loads(Path(path).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported way"):
        PretokenEncoder(str(tmp_path / "other.json"))
