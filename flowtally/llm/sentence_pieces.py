"""SentencePiece BPE encoding and decoding that matches the reference library's output.

The library is only used to load and validate the model. Texts are split at boundaries that no piece
can span, and each distinct segment is encoded once per worker with a backtracking encoder. Models
must use byte fallback, with no normalisation or user-defined pieces, as is typical for LLMs.
"""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowtally.llm.backtracking import BacktrackingEncoder
from flowtally.llm.batches import (
    texts_to_bytes,
    split_texts,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    bytes_to_texts,
)
from flowtally.llm.documents import doc_id, sanitized_text
from flowtally.llm.encoding_cache import EncodingCache
from flowtally.operators.side_input import broadcast_object

# SentencePiece's whitespace marker. This module stores pieces with a literal space instead.
_SPACE_MARK = "▁"
# Compatibility check: a model is rejected if our encoding of this text differs from the library's.
_PROBE_TEXT = "  Ｗide ﬁt,\tunbelievable tokenizations  of é ½ 1234567 \U0001f9ff\n"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A broadcastable SentencePiece vocabulary. Each worker lazily builds its own encoder."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece], self._scores[piece] = token_id, processor.get_score(
                    token_id
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_plain, self._is_byte = np.zeros((2, len(surfaces)), bool)
        self._is_plain[list(self._ids.values())] = True
        self._is_byte[list(self._byte_ids.values())] = True
        self._cuts = self._pairs_in_no_piece()
        self._encoder = self._cache = None
        if len(self._byte_ids) < 256 or self._encode_one(
            _PROBE_TEXT
        ) != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

    def __getstate__(self) -> dict:
        return vars(self) | {"_encoder": None, "_cache": None}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        if self._cache is None:
            self._encoder = BacktrackingEncoder(self._ids, self._scores)
            self._cache = EncodingCache(self._encode_stretch)
        data, offsets = texts_to_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        # Prepend a space (SentencePiece's dummy prefix) to every non-empty text.
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        is_start = np.zeros(len(data), bool)
        is_start[1:] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        segments, text_offsets = split_texts(
            data, offsets + lengths_to_offsets(has_text), is_start
        )
        ids, id_offsets = self._cache.ids(segments)
        return to_list_array(ids, id_offsets[text_offsets])

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError("an id is null or not in the vocabulary")
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        data, byte_offsets = texts_to_bytes(self._surfaces.take(ids))
        raw_texts = bytes_to_texts(
            data, byte_offsets[offsets], pa.large_binary()
        ).to_pylist()
        special_counts = np.diff(
            lengths_to_offsets(~(self._is_plain | self._is_byte)[ids])[offsets]
        )
        texts = []
        for raw, start, end, n_special in zip(
            raw_texts, offsets, offsets[1:], special_counts
        ):
            if n_special:
                texts.append(self._decode_with_special_ids(ids[start:end]))
            else:
                strip_prefix = end > start and self._is_plain[ids[start]]
                texts.append(
                    _decode_utf8(raw.removeprefix(b" ") if strip_prefix else raw)
                )
        return texts

    def _decode_with_special_ids(self, ids: np.ndarray) -> str:
        """Decode ids with special tokens. Control tokens emit no text but split UTF-8 sequences."""
        tokens = list(zip(ids, self._surfaces.take(ids).to_pylist()))
        runs = groupby(tokens, key=lambda token: self._is_byte[token[0]])
        text = "".join(
            _decode_utf8(b"".join(surface for _, surface in run)) for _, run in runs
        )
        strip_prefix = next(
            (self._is_plain[token_id] for token_id, surface in tokens if surface), False
        )
        return text.removeprefix(" ") if strip_prefix else text

    def _encode_one(self, text: str) -> list[int]:
        return self.encode(pa.array([text]))[0].as_py()

    def _encode_stretch(self, segment: str) -> list[int]:
        in_vocab = self._ids.__contains__
        if all(map(in_vocab, segment)):
            return self._encoder.encode(segment)
        ids = []
        for is_known, characters in groupby(segment, key=in_vocab):
            run = "".join(characters)
            ids += (
                self._encoder.encode(run)
                if is_known
                else map(self._byte_ids.get, run.encode())
            )
        return ids

    def _pairs_in_no_piece(self) -> np.ndarray:
        """Build a lookup table of safe split points, indexed by byte pair as a 16-bit integer."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        pairs = {
            pair for raw in map(str.encode, self._ids) for pair in zip(raw, raw[1:])
        }
        for pair in pairs:
            can_split[pair] = False
        return can_split.ravel()


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Tokenize each row's text with the model file at `model`, returning `doc_id` and `ids`.

    Null and empty texts produce no tokens. Rows are encoded independently, so `doc_id` may be null
    or duplicated.
    """
    model_bc = broadcast_object(docs.sparkSession, PieceModel(model))
    texts = docs.select(doc_id(), sanitized_text())
    return map_slices(
        texts, lambda batch: [model_bc.value.encode(batch)], "ids ARRAY<INT>"
    )


def decode_pieces(rows: DataFrame, model: str) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    Null and empty lists decode to an empty string, and each invalid UTF-8 byte becomes U+FFFD. A
    null or out-of-range token id fails the job.
    """
    model_bc = broadcast_object(rows.sparkSession, PieceModel(model))
    id_lists = rows.select(doc_id(), F.col("ids").cast("array<int>"))
    return map_slices(
        id_lists, lambda ids: [model_bc.value.decode(ids)], "text STRING", ["ids"]
    )


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Return the `encode_pieces` output plus the round-trip `decoded` text, in a single pass."""
    model_bc = broadcast_object(docs.sparkSession, PieceModel(model))

    def round_trip(texts: pa.Array) -> tuple[pa.ListArray, list[str]]:
        ids = model_bc.value.encode(texts)
        return ids, model_bc.value.decode(ids)

    texts = docs.select(doc_id(), sanitized_text())
    return map_slices(texts, round_trip, "ids ARRAY<INT>, decoded STRING")


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape"))
