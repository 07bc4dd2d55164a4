"""Reports built on exact word counts. Ties between words are broken by code point order."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.text import has_words, words
from flowtally.operators.ranking import Order, rank_all, top_k, top_k_per_group
from flowtally.operators.skew import join_skewed
from flowtally.session import shuffle_partitions
from flowtally.sources.scratch import cached, materialize
from flowtally.words.counting import count_words, normalize_word_list

# A few thousand words of prose have so few repeats that the counts are larger than the raw lines.
SHORT_FILE_BYTES = 2**16
# Shuffle overhead per line, excluding its text.
_LINE_OVERHEAD_BYTES = 32
# Target bytes per task when repartitioning by file, capped at a few tasks per shuffle partition.
# Each task holds both partial and final counts, so it must have fewer words than a count partition.
_TASK_BYTES = 2**19
_TASKS_PER_PARTITION = 3
# Repartitioned files are several times smaller than a task's input, so hash partitions are balanced.
_FILES_PER_TASK = 4


def most_frequent_first() -> Order:
    """Return the sort order for all word rankings: count descending, then word ascending."""
    return F.desc("count"), F.asc("word")


def top_words(lines: DataFrame, stop_words: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most frequent words, excluding stop words."""
    # Spark would push an anti join below the aggregation and look up every occurrence.
    stop_flags = normalize_word_list(stop_words).withColumn("is_stop_word", F.lit(True))
    counts = (
        count_words(lines)
        .join(stop_flags, "word", "left")
        .where(F.col("is_stop_word").isNull())
    )
    return top_k(counts, most_frequent_first(), k).select("rank", "word", "count")


def top_words_per_file(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most frequent words per `file_id`. `lines` is scanned more than once."""
    rankings = (
        top_k_per_group(
            count_words(subset, by=["file_id"]), "file_id", most_frequent_first(), k
        )
        for subset in _split_by_file_size(lines)
    )
    return reduce(DataFrame.unionByName, rankings).select(
        "file_id", "rank", "word", "count"
    )


def _split_by_file_size(lines: DataFrame) -> list[DataFrame]:
    """Split off the lines of large files, and repartition the remaining lines by `file_id`.

    Repartitioned files are counted and ranked with no further shuffle. Large files would cause
    skew, so their counts are distributed by word; there are at most a few per task for any input.
    Unless short files make up most of the remaining text, shuffling counts is cheaper for that text
    too, and `lines` is returned unsplit.
    """
    max_tasks = _TASKS_PER_PARTITION * shuffle_partitions(lines.sparkSession)
    file_id, size = F.col("file_id"), F.col("size")
    line_size = F.coalesce(F.octet_length("line_text"), F.lit(0)) + _LINE_OVERHEAD_BYTES
    with cached(
        lines.groupBy(file_id).agg(F.sum(line_size).alias("size")).dropna()
    ) as file_sizes:
        short_size = F.when(size <= SHORT_FILE_BYTES, size)
        total_bytes, short_bytes = (
            file_sizes.agg(F.sum(size), F.sum(short_size)).fillna(0).first()
        )
        n_tasks = min(total_bytes // _TASK_BYTES + 1, max_tasks)
        large_file_sizes = dict(
            file_sizes.where(size > total_bytes / (_FILES_PER_TASK * n_tasks)).collect()
        )
    if short_bytes <= (total_bytes - sum(large_file_sizes.values())) / 2:
        return [lines]
    is_large = file_id.isNull() | file_id.isin(list(large_file_sizes))
    return [lines.where(is_large), lines.where(~is_large).repartition(n_tasks, file_id)]


def rank_coverage(lines: DataFrame) -> DataFrame:
    """Rank all words by frequency, with the cumulative fraction of occurrences at each rank."""
    return rank_all(count_words(lines), most_frequent_first(), "count").select(
        "word",
        "count",
        "rank",
        F.col("running_total").alias("running_count"),
        (F.col("running_total") / F.col("grand_total")).alias("coverage"),
    )


def folder_profile(lines: DataFrame) -> DataFrame:
    """Count files, lines, wordless lines, words, distinct words and words seen once per `folder`."""
    per_file = lines.groupBy("folder", "file_id").agg(
        F.lit(1).alias("n_files"),
        F.count("*").alias("n_lines"),
        F.count_if(~has_words("line_text")).alias("n_wordless"),
    )
    per_word = count_words(lines, by=["folder"]).select(
        "folder",
        F.col("count").alias("n_words"),
        F.lit(1).alias("n_distinct"),
        (F.col("count") == 1).cast("int").alias("n_once"),
    )
    metrics = (
        per_file.drop("file_id")
        .unionByName(per_word, allowMissingColumns=True)
        .fillna(0)
    )
    return metrics.groupBy("folder").agg(
        *(F.sum(name).alias(name) for name in metrics.columns[1:])
    )


def count_pairs(lines: DataFrame) -> DataFrame:
    """Count bigrams within lines, with each one's `share` of the bigrams with the same first word."""
    line_words = F.col("line_words")
    n_bigrams = F.size(line_words) - 1
    bigrams = F.arrays_zip(
        F.slice(line_words, 1, n_bigrams), F.slice(line_words, 2, n_bigrams)
    )
    counts = materialize(
        lines.select(words("line_text").alias("line_words"))
        .select(F.inline(F.when(n_bigrams > 0, bigrams)).alias("word", "next_word"))
        .groupBy("word", "next_word")
        .count()
    )
    totals = counts.groupBy("word").agg(
        F.sum("count").alias("total"), F.count("*").alias("n_pairs")
    )
    share = (F.col("count") / F.col("total")).alias("share")
    return join_skewed(counts, totals, "word", "n_pairs").select(*counts.columns, share)


def count_files(counts: DataFrame) -> int:
    """Return the number of distinct `file_id` values in a DataFrame of per-file counts."""
    return counts.select("file_id").distinct().count()


def file_word_weights(lines: DataFrame) -> DataFrame:
    """Compute TF-IDF per file and word: count * ln(files with words / files with this word)."""
    counts = materialize(count_words(lines, by=["file_id"]))
    doc_frequencies = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    tf_idf = F.col("count") * F.log(count_files(counts) / F.col("n_files"))
    return join_skewed(counts, doc_frequencies, "word", "n_files").select(
        *counts.columns, "n_files", tf_idf.alias("weight")
    )


def compare_vocabularies(archive_words: DataFrame, feed_words: DataFrame) -> DataFrame:
    """Compare word counts. `lift` is the ratio of feed to archive relative frequency."""
    in_feed = F.col("in_feed")
    counts = materialize(
        archive_words.select("word", F.lit(False).alias("in_feed"))
        .unionByName(feed_words.select("word", F.lit(True).alias("in_feed")))
        .groupBy("word")
        .agg(
            F.count_if(~in_feed).alias("archive_count"),
            F.count_if(in_feed).alias("feed_count"),
        )
    )
    archive_share, feed_share = (
        F.col(column) / counts.agg(F.sum(column)).scalar()
        for column in ("archive_count", "feed_count")
    )
    in_both = F.least("archive_count", "feed_count") > 0
    return counts.withColumn("lift", F.when(in_both, feed_share / archive_share))
