"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the `documents` schema. The first stage drops null and short texts, and the
second drops duplicate rows; empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.encoding_cache import tokenizer_path
from flowtally.llm.exact_dedup import drop_copies
from flowtally.llm.packing import pack_documents
from flowtally.llm.quality import keep_passing
from flowtally.llm.queries import PACKING_TOKENIZER, read_documents
from flowtally.llm.secret_scan import redact_secrets
from flowtally.llm.simhash import drop_near_duplicates
from flowtally.sources.scratch import materialize, materialized, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule in the prose policy."""
    return keep_passing(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to an offset in a 2,048-token sequence.

    Each chunk keeps its token `ids` (little-endian 32-bit integers) and their checksum `ids_crc32`.
    `flowtally.llm.packing.assemble_sequences` combines the chunks into one row per sequence.
    """
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)).select(
        *("doc_id", "piece", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    with ExitStack() as temp_tables:
        for _, stage in STAGES:
            # Once a stage's output is written, its input and scratch tables are deleted.
            with temp_tables.pop_all(), scratch_scope():
                docs = temp_tables.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return materialize(docs)
