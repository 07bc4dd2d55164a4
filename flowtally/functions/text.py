"""Column expressions for splitting text into lines and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.functions.names import as_column

SPACE = " "
COMMA = ","

# The JVM splits on these without its regex engine, and they do not affect how adjacent characters
# are lowercased.
PLAIN_DELIMITERS = (SPACE, COMMA)

# Padding is every character up to U+0020: the control characters and the ASCII space.
PADDING_CHARS = "".join(map(chr, range(0x21)))


def split_line(line: Column | str, delimiters: str = SPACE) -> Column:
    """Split a line into non-empty tokens, preserving case. Delimiter characters match literally."""
    if not delimiters:
        raise ValueError("at least one delimiter is needed")
    if delimiters in PLAIN_DELIMITERS:
        return F.array_remove(F.split(line, delimiters), "")
    code_points = "".join(rf"\x{{{ord(character):x}}}" for character in delimiters)
    return F.regexp_extract_all(line, F.lit(f"[^{code_points}]+"), 0)


def words(line: Column | str, delimiters: str = SPACE) -> Column:
    """Split a line into non-empty, lowercase tokens."""
    return split_line(F.lower(line), delimiters)


def replace_line_breaks(text: Column | str) -> Column:
    """Replace line endings with spaces, so the whole text tokenizes the same way as its lines."""
    terminated = F.concat(text, F.lit("\n"))
    return F.replace(
        F.replace(terminated, F.lit("\r\n"), F.lit(SPACE)), F.lit("\n"), F.lit(SPACE)
    )


def has_words(line: Column | str, delimiters: str = SPACE) -> Column:
    """Check whether a line contains a non-delimiter character; false for a null line."""
    return F.coalesce(F.btrim(line, F.lit(delimiters)) != "", F.lit(False))


def strip_padding(word: Column | str) -> Column:
    """Trim spaces and control characters from both ends, preserving other Unicode whitespace."""
    word = as_column(word)
    # Trimming a set of characters is slow, so check the first and last bytes before trimming.
    is_padded = (word < "!") | (F.substring(word.cast("binary"), -1, 1) < F.lit(b"!"))
    return F.when(is_padded, F.btrim(word, F.lit(PADDING_CHARS))).otherwise(word)


def drop_carriage_return(line: Column) -> Column:
    """Remove the single trailing CR left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
