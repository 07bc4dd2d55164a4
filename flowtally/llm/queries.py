"""Predefined reports on the `documents` table of a data folder, one per corpus operator.

Each report applies its operator to the whole table and replaces long outputs with their digests.
Where the result, or its model-independent part, can be expressed in SQL, an equivalent DuckDB query
is defined next to the report.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm import quality, secret_scan
from flowtally.llm.encoding_cache import tokenizer_path
from flowtally.llm.exact_dedup import mark_duplicates
from flowtally.llm.licenses import scan_licenses
from flowtally.llm.line_dedup import drop_recurring_lines
from flowtally.llm.packing import assign_slots, split_into_pieces
from flowtally.llm.sentence_pieces import encode_and_decode
from flowtally.llm.simhash import cluster_near_duplicates
from flowtally.llm.substring_dedup import remove_repeated_passages
from flowtally.llm.token_counts import count_tokens
from flowtally.sources.files import Folder
from flowtally.sources.tables import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024

# A table below this size per core may be read as a single split, and is cheap to repartition.
_SMALL_BYTES_PER_CORE = 4 * 2**20

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_PLACED_WORDS_SQL = "SELECT r, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs"


def _window_sql(width: int) -> str:
    """Build SQL for the `width`-word window starting at each row, null if too few words remain."""
    next_words = (
        f"lead(word, {offset}) OVER (PARTITION BY r ORDER BY i)"
        for offset in range(1, width)
    )
    return " || ' ' || ".join(["word", *next_words])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small to use all cores."""
    path = table_path(data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    is_small = Folder(spark, path).size() < n_cores * _SMALL_BYTES_PER_CORE
    return docs.repartition(n_cores) if is_small else docs


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, its failed rules, and whether it passes the prose policy."""
    ledger = quality.apply_policy(quality.build_ledger(read_documents(spark, data_dir)))
    return ledger.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


QUALITY_MEASURES_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS r, doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT r, i, count(*) OVER (PARTITION BY r, words) AS n
    FROM (SELECT r, i, {_window_sql(8)} AS words FROM ({_PLACED_WORDS_SQL}))
    WHERE words IS NOT NULL),
repeats AS (
    SELECT r, count(DISTINCT place) AS n
    FROM (SELECT r, unnest(range(i, i + 8)) AS place FROM windows WHERE n > 1) GROUP BY r)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (r)
"""


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 1,024-token context."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of 13-word windows in earlier documents."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


REPEATED_PASSAGES_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS r, doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT r, i, doc_id > min(doc_id) OVER (PARTITION BY words) AS is_repeat
    FROM (SELECT r, i, doc_id, {_window_sql(13)} AS words FROM ({_PLACED_WORDS_SQL}))
    WHERE words IS NOT NULL),
removed AS (SELECT DISTINCT r, unnest(range(i, i + 13)) AS i FROM windows WHERE is_repeat),
kept AS (
    SELECT r, count(*) AS n, string_agg(word, ' ' ORDER BY i) AS text
    FROM ({_PLACED_WORDS_SQL}) ANTI JOIN removed USING (r, i) GROUP BY r)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (r)
"""


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed 2,048-token sequences."""
    return packing_manifest(read_documents(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece with its assigned slot and a checksum in place of its token ids."""
    pieces = split_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER))
    return assign_slots(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: match counts per pattern, and all their spans.

    A pattern's span covers its whole match, so an assignment's span starts at the keyword.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return secret_scan.find_secrets(
        read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates (ignoring whitespace) is kept."""
    marked = mark_duplicates(read_documents(spark, data_dir))
    text_sha256 = F.translate(F.hex("digest"), "ABCDEF", "abcdef")
    return marked.withColumn("text_sha256", text_sha256).drop("digest")


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER ranked = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id NULLS LAST)
"""


def sentence_piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of the ids and decoded text."""
    tokenized = encode_and_decode(
        read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL)
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, keeping them in the first document."""
    cleaned = drop_recurring_lines(read_documents(spark, data_dir))
    n_dropped = F.size("dropped_lines").cast("bigint").alias("n_dropped")
    return cleaned.select("doc_id", "n_lines", n_dropped, "text")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, exact phrase positions, and best match score."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    exact_spans = F.filter("spans", lambda span: span["exact"])
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(exact_spans).cast("bigint").alias("n_base"),
        F.array_min(exact_spans["start"]).cast("bigint").alias("first_word"),
        F.array_max(exact_spans["start"]).cast("bigint").alias("last_word"),
        format_labels(exact_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


LICENSE_PHRASES_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS r, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT r, i - 1 AS place, CASE
        WHEN two = 'cc by' THEN 'cc-by'
        WHEN three = 'general public license' THEN 'gpl'
        WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM (
        SELECT r, i, {_window_sql(2)} AS two, {_window_sql(3)} AS three
        FROM ({_PLACED_WORDS_SQL}))),
found AS (
    SELECT r, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places WHERE label IS NOT NULL GROUP BY r)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM docs LEFT JOIN found USING (r)
"""
