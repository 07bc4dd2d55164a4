"""Synthetic test corpora, including fake credentials and garbled characters."""

import random
import re
from hashlib import sha256
from typing import NamedTuple


class Corpus(NamedTuple):
    folder: str
    rows: list[tuple[int | None, str | None]]

    @property
    def filled(self) -> list[tuple[int | None, str]]:
        """Return the rows with null texts replaced by empty strings."""
        return [(doc_id, text or "") for doc_id, text in self.rows]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def hex_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def prose(seed: int, n_words: int) -> str:
    """Generate random pseudo-words, with no passages shared between different seeds."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprstwñ" for b in "aeioué"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_fuzz_text(seed: int, n_parts: int) -> str:
    """Concatenate random fragments that are edge cases for tokenizers and splitters."""
    parts = (
        *(
            " ",
            " ",
            "  ",
            "\n",
            "\r\n",
            "\t",
            "\v",
            "\f",
            "\x00",
            "\x1c",
            "\x85",
            "\xa0",
            " ",
        ),
        *("　", "​", "﻿", "�", "▁", "'s", "'", "'ll", "n't", ",", ".", "!!", "<"),
        *(
            "the",
            "Word",
            "é",
            "é",
            "́",
            "İ",
            "ΟΔΟΣ",
            "ß",
            "ſ",
            "K",
            "漢字",
            "한",
            "🙂",
        ),
        *(
            "क़",
            "7",
            "2024",
            "½",
            "<|endoftext|>",
            "<|startoftext|>",
            "<s>",
            "<0x41>",
            "|",
            "=",
        ),
    )
    return "".join(random.Random(seed).choices(parts, k=n_parts))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows covering nulls, blanks, ties, duplicate rows and IDs, skew and very long text."""
    hot_text = prose(1, 60)
    passage = prose(2, 55)
    shared_prefix = prose(3, 700)
    texts = [
        *(None, None, "", " \t\n\v\f\r", "\n\n", "word", "two words", "\xa0"),
        *(
            hot_text,
            hot_text.replace(" ", "  "),
            hot_text.replace(" ", "\n"),
            hot_text.upper(),
        ),
        *[hot_text] * 40,
        *(f"{prose(10 + n, 30)} {passage} {prose(50 + n, n)}" for n in range(12)),
        *(f"{shared_prefix} {prose(100 + n, 1)}" for n in range(8)),
        *(generate_fuzz_text(n, 150) for n in range(12)),
        *(
            f"Page {n} of 9 seen by {prose(n, 1)} today\n{prose(200 + n, 25)}\n"
            for n in range(5)
        ),
        "a " * 400,
        "a b " * 30 + "c",
        "x" * 70_000,
        "\n".join(prose(300 + n, 40) for n in range(1500)) + " " + passage,
        f'{prose(4, 30)} é token = "{"0f" * 20}" AKIA{"Q7" * 8} PassWord:\'short1\' api_key=abcdefgh',
        f"{prose(5, 30)} CC BY cc-by. All\nRIGHTS reserved; GNU General Public License, version 3",
    ]
    rows = list(enumerate(texts, start=-3))
    return [
        *rows,
        *[(500, prose(6, 40))] * 3,
        (501, prose(7, 40)),
        (501, prose(7, 40) + " " + passage),
        *[(None, hot_text), (None, prose(8, 40)), (None, prose(8, 40)), (None, None)],
        (2**63 - 1, passage),
        (-(2**63), prose(9, 25)),
    ]
