"""Synthetic labelled data for training the secret tagger. All credentials are randomly generated."""

import random
import string
import uuid
from collections.abc import Iterator
from itertools import accumulate

Example = tuple[str, list[tuple[int, int]]]

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE32 = string.ascii_uppercase + "234567"
_BASE64 = _ALPHANUMERIC + "+/"
_BASE64_URL = _ALPHANUMERIC + "-_"

# Publicly documented access token formats: prefix, alphabet and length of the random part.
_KEY_FORMATS = (
    ("AKIA", _BASE32, 16),
    ("ASIA", _BASE32, 16),
    ("AIza", _BASE64_URL, 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("gho_", _ALPHANUMERIC, 36),
    ("ghs_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", _ALPHANUMERIC, 36),
    ("rk_live_", _ALPHANUMERIC, 24),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk_test_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
)
_SECRET_NAMES = (
    "password passwd pwd db_pass passphrase secret client_secret secret_key token auth_token "
    "access_token api_key apikey x-api-key private_key secret_access_key credentials"
).split()
_NON_SECRET_NAMES = (
    "name user host port version id user_id uuid path color timeout mode commit checksum "
    "token_count password_length key_name secret_id"
).split()
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "false",
    "${NAME}",
    "os.environ",
    "[REDACTED]",
    "<hidden>",
)
_ASSIGNMENTS = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "--{}={}",
)
_SYLLABLES = [
    a + b for a in ("", *"bcdfghklmnprstwzçñß", "th", "sch") for b in "aaeeeiioouéü"
]
_WORDS = "the a of and is to in key token password secret access private test live end pass".split()

# Temporary delimiter placed around each secret while a text is being generated.
_SPAN_MARKER = "\0"


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield prose and config texts containing secrets and hard negatives.

    Each text is paired with the spans of its secrets, as code point offsets.
    """
    generator = _ExampleGenerator(seed)
    for _ in range(count):
        parts = generator.text().split(_SPAN_MARKER)
        ends = list(accumulate(map(len, parts)))
        yield "".join(parts), list(zip(ends[::2], ends[1::2]))


class _ExampleGenerator(random.Random):
    def text(self) -> str:
        factories = (self.prose, self.look_alike, self.plain_setting, self.secret)
        is_prose = self.random() < 0.65
        weights = (8, 3, 0.5, 3) if is_prose else (1, 1, 4, 3)
        parts = [
            factory()
            for factory in self.choices(factories, weights, k=self.randint(1, 7))
        ]
        separators = " " * 5 + "\n" if is_prose else "\n"
        return "".join(part + self.choice(separators) for part in parts).rstrip()

    def run(self, alphabet: str, min_len: int, max_len: int | None = None) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_len, max_len or min_len))
        )

    def word(self) -> str:
        if self.random() < 0.25:
            return self.choice(_WORDS)
        return "".join(
            self.choices(_SYLLABLES, k=self.choice((1, 2, 2, 3, 3, 4, 5, 7, 10, 14)))
        )

    def prose(self) -> str:
        case_fns = self.choice([[str.lower] * 6 + [str.title]] * 5 + [[str.upper]])
        seps = self.choice(
            [[" "] * 8 + [", ", ". ", ".", "-", ": ", "'"]] * 5 + [["!! ", " | "]]
        )
        words = (self.choice(case_fns)(self.word()) for _ in range(self.randint(1, 9)))
        return "".join(word + self.choice(seps) for word in words).rstrip(" -:'")

    def look_alike(self) -> str:
        def digits(min_len: int, max_len: int | None = None) -> str:
            return self.run(string.digits, min_len, max_len)

        factories = (
            lambda: digits(1, 19),
            lambda: digits(16),
            lambda: ".".join(digits(1, 3) for _ in range(self.randint(2, 4))),
            lambda: f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}:{digits(2)}Z",
            lambda: f"{self.word()}.{digits(2)}@{self.word()}{digits(0, 1)}.example.com",
            lambda: f"https://example.com/{self.word()}/{self.word()}{digits(0, 4)}.html",
            lambda: self.word()
            + "".join(self.word().title() for _ in range(self.randint(1, 4))),
            lambda: self.choice((str.upper, str.title, str.lower))(self.word())
            + digits(1, 4),
            lambda: "_".join(self.word().upper() for _ in range(self.randint(2, 3))),
            lambda: str(uuid.UUID(int=self.getrandbits(128))),
            lambda: self.run(_HEX, 6, 12),
        )
        return self.choice(factories)()

    def plain_setting(self) -> str:
        if self.random() < 0.25:
            return self.assignment(_SECRET_NAMES, self.choice(_PLACEHOLDERS))
        return self.assignment(
            _NON_SECRET_NAMES, self.choice((self.word, self.look_alike))()
        )

    def assignment(self, names: list[str], value: str) -> str:
        name = self.choice((str.lower, str.lower, str.upper, str.title))(
            self.choice(names)
        )
        return self.choice(_ASSIGNMENTS).format(name, value)

    def secret(self) -> str:
        def make_span(*factories) -> str:
            return _SPAN_MARKER + self.choice(factories)() + _SPAN_MARKER

        def make_assignment() -> str:
            return self.assignment(
                _SECRET_NAMES, make_span(self.password, self.opaque, self.key)
            )

        factories = (
            *[make_assignment] * 5,
            *[lambda: make_span(self.key)] * 3,
            lambda: f"Authorization: Bearer {make_span(self.opaque, self.key)}",
            lambda: f"Authorization: Basic {make_span(self.opaque)}",
            lambda: f"{self.word()}://{self.word()}:{make_span(self.password)}@example.com/db",
            lambda: f"-----BEGIN PRIVATE KEY-----\n{make_span(self.block)}\n-----END PRIVATE KEY-----",
        )
        return self.choice(factories)()

    def password(self) -> str:
        factories = (
            lambda: self.run(_ALPHANUMERIC, 8, 20),
            lambda: self.choice("!#$%*_").join(
                self.run(_ALPHANUMERIC, 4, 9) for _ in range(2)
            ),
            lambda: self.run(string.ascii_lowercase, 5, 9).title()
            + self.run(string.digits, 1, 4),
        )
        return self.choice(factories)()

    def opaque(self) -> str:
        alphabet = self.choice(
            (_HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64, _BASE64_URL)
        )
        return self.run(alphabet, 16, 48).strip("+/-_")

    def key(self) -> str:
        kind = self.random()
        if kind < 0.1:
            parts = (
                prefix + self.run(_BASE64_URL, 16, 50)
                for prefix in ("eyJh", "eyJz", "")
            )
            return ".".join(parts).rstrip("-_")
        if kind < 0.2:
            numeric_ids = "-".join(self.run(string.digits, 11, 13) for _ in range(2))
            return f"xox{self.choice('bp')}-{numeric_ids}-{self.run(_ALPHANUMERIC, 24)}"
        prefix, alphabet, length = self.choice(_KEY_FORMATS)
        return prefix + self.run(alphabet, length).rstrip("-_")

    def block(self) -> str:
        lines = [self.run(_BASE64, 64) for _ in range(self.randint(1, 3))]
        return "\n".join(["MIIE" + self.run(_BASE64, 60), *lines]).rstrip("+/")
