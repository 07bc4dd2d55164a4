"""Column expressions and row identity helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.names import quoted

# Word separators, as literal characters and as the body of a regex character class.
WHITESPACE = " \t\n\v\f\r"
WHITESPACE_CLASS = r"\x20\x09-\x0D"


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text`, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def doc_key() -> Column:
    """Build a key for joining results back to their rows, even with null or duplicate ids.

    Unlike a row number, the key is deterministic across scans and task retries.
    """
    return F.struct(doc_id(), F.xxhash64(sanitized_text()).alias("text_hash")).alias(
        "doc_key"
    )


def extract_words(text: Column) -> Column:
    """Split `text` on whitespace into an array of non-empty words."""
    # Splitting on a single literal character avoids a regex match per word.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the 1-based start position of each sliding window of `width` items."""
    last = F.size(items) - width + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(
        F.array().cast("array<int>")
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(*columns: Column) -> Column:
    """Project `columns` so Spark cannot inline their expressions into later filters or selects."""
    return F.inline(F.array(F.struct(*columns)))


def to_doc_struct(docs: DataFrame) -> Column:
    """Pack all columns into a `doc` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, docs.columns)).alias("doc")


def tie_breaker(docs: DataFrame) -> Column:
    """Return a hash that deterministically orders `to_doc_struct` rows with the same id."""
    other_cols = [F.col("doc")[name] for name in docs.columns if name != "text"]
    return F.xxhash64(F.col("doc.text"), F.struct(*other_cols).cast("string"))


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `doc_key` in `keys`."""
    # Stored keys have nullable fields. Cast up front, as a cast in the join would add a shuffle.
    join_key = doc_key().cast(keys.schema["doc_key"].dataType).alias("doc_key")
    dedup_window = Window.partitionBy("doc_key").orderBy(tie_breaker(docs))
    # Spark also applies the rank filter before the shuffle, so duplicate rows do not cause skew.
    return (
        docs.select(join_key, to_doc_struct(docs))
        .withColumn("place", F.row_number().over(dedup_window))
        .where("place = 1")
        .join(keys.select("doc_key"), "doc_key", "left_semi")
        .select("doc.*")
    )
