"""A token id cache that avoids re-encoding repeated text pieces within a Python worker."""

import os
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from flowtally.llm.batches import texts_to_bytes

# These limits keep a cache under about 100 MB for typical words, and bounded for any input.
GENERATION_ENTRIES = 300_000
MAX_CACHED_CHARACTERS = 32


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


class EncodingCache:
    """A two-generation cache of token ids. Pieces unused for a full generation are evicted."""

    def __init__(
        self,
        encode: Callable[[str], Sequence[int]],
        generation_entries: int = GENERATION_ENTRIES,
    ):
        self._encode = encode
        self._generation_entries = generation_entries
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `pieces` and each piece's offset into them."""
        dict_array = pieces.dictionary_encode()
        distinct_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._packed_ids(distinct_pieces), pa.large_binary())
        data, offsets = texts_to_bytes(packed.take(dict_array.indices))
        return data.view(np.int32), offsets // 4

    def _packed_ids(self, pieces: list[str]) -> list[bytes]:
        if len(self._recent) >= self._generation_entries:
            self._recent, self._older = {}, self._recent
        cached = zip(pieces, list(map(self._recent.get, pieces)))
        return [self._fetch(piece) if ids is None else ids for piece, ids in cached]

    def _fetch(self, piece: str) -> bytes:
        ids = self._older.pop(piece, None)
        if ids is None:
            ids = array("i", self._encode(piece)).tobytes()
        if len(piece) <= MAX_CACHED_CHARACTERS:
            self._recent[piece] = ids
        return ids
