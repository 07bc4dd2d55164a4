"""Tokenization and word counts for DataFrames with a `line_text` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.names import quoted
from flowtally.functions.records import format_tuple_record
from flowtally.functions.text import PLAIN_DELIMITERS, SPACE, strip_padding, words
from flowtally.sources.scratch import materialize
from flowtally.sources.text import LineSink, print_lines, read_lines


def tokenize(
    lines: DataFrame,
    delimiters: str = SPACE,
    *,
    trim: bool = False,
    positions: bool = False,
) -> DataFrame:
    """Explode `line_text` into one row per `word`, in a batch or streaming DataFrame.

    `trim` strips padding after empty tokens are dropped, so a whitespace-only token is kept as an
    empty string. `positions` adds each word's 1-based `position` among the words of its line.
    """
    other_columns = [quoted(name) for name in lines.columns if name != "line_text"]
    if positions:
        indexed_words = F.posexplode(words("line_text", delimiters)).alias(
            "position", "word"
        )
        tokens = lines.select(*other_columns, indexed_words).withColumn(
            "position", F.col("position") + 1
        )
    elif delimiters in PLAIN_DELIMITERS:
        # Split first so ASCII words take the lowercasing fast path, even in non-ASCII lines.
        raw_tokens = lines.select(
            *other_columns, F.explode(F.split("line_text", delimiters)).alias("word")
        )
        tokens = raw_tokens.where(F.col("word") != "").withColumn(
            "word", F.lower("word")
        )
    else:
        tokens = lines.select(
            *other_columns, F.explode(words("line_text", delimiters)).alias("word")
        )
    if not trim:
        return tokens
    # Use a generator so downstream filters and joins on the word do not re-evaluate the trim.
    return tokens.withColumn("word", F.explode(F.array(strip_padding("word"))))


def count_words(
    lines: DataFrame,
    delimiters: str = SPACE,
    *,
    trim: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the `count` of each `word`, optionally grouped by the columns in `by`."""
    return tokenize(lines, delimiters, trim=trim).groupBy(*by, "word").count()


def normalize_word_list(word_list: DataFrame) -> DataFrame:
    """Lowercase a manually maintained word list and drop nulls. Words are not trimmed."""
    return word_list.where(F.col("word").isNotNull()).select(
        F.lower("word").alias("word")
    )


def count_words_in_files(
    spark: SparkSession,
    input_path: str,
    sink: LineSink = print_lines,
    *,
    delimiters: str = SPACE,
) -> DataFrame:
    """Count words in text files, write each to `sink` as `(word,count)` and return the counts."""
    counts = materialize(count_words(read_lines(spark, input_path), delimiters))
    sink(counts.select(format_tuple_record()))
    return counts
