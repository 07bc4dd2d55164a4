"""Batch query plans for word tokenization, counting and ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.text import COMMA, split_line, strip_padding
from flowtally.operators import keyed
from flowtally.plans import sql
from flowtally.sources.scratch import resolve_output_path, scratch_path
from flowtally.sources.stored import daily_loads
from flowtally.sources.tables import read_table, repartition_if_small, read_word_list
from flowtally.words import reports, routing, sketches
from flowtally.words.counting import count_words, normalize_word_list, tokenize
from flowtally.words.totals import CurrentWordTotals, WordTotals

# Space, tab, comma, period, semicolon, question mark, exclamation mark, pipe and backslash.
PUNCTUATION_DELIMITERS = " \t,.;?!|\\"

_ARCHIVE_WORDS = sql.explode_words("text_lines")


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split archive lines on spaces, returning each word with its position and a count of 1."""
    lines = read_table(spark, data_dir, "text_lines").drop("folder")
    return keyed.with_unit_count(tokenize(lines, positions=True))


TOKENIZE_SPACE_SQL = f"""
    SELECT file_id, line_no, generate_subscripts(words, 1)::INT AS position,
        unnest(words) AS word, 1::BIGINT AS count
    FROM (SELECT *, {sql.pieces(" ")} AS words FROM text_lines)
"""


def tokenize_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split feed lines on commas, returning each raw and trimmed word with its position."""
    lines = read_table(spark, data_dir, "feed_lines").select("line_id", "line_text")
    return tokenize(lines, COMMA, positions=True).withColumn(
        "trimmed_word", strip_padding("word")
    )


TOKENIZE_COMMA_SQL = f"""
    SELECT line_id, generate_subscripts(words, 1)::INT AS position, unnest(words) AS word,
        {sql.trimmed("unnest(words)")} AS trimmed_word
    FROM (SELECT *, {sql.pieces(",")} AS words FROM feed_lines)
"""


def tokenize_comma_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trimmed feed word with a count of 1. Blank tokens become empty strings."""
    lines = read_table(spark, data_dir, "feed_lines").select("line_id", "line_text")
    return keyed.with_unit_count(tokenize(lines, COMMA, trim=True))


TOKENIZE_COMMA_TRIM_SQL = f"""
    SELECT line_id, word, 1::BIGINT AS count FROM {sql.explode_words("feed_lines", ",", trim=True)}
"""


def line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive line lowercased and trimmed, with its original length and word count."""
    return read_table(spark, data_dir, "text_lines").select(
        "file_id",
        "line_no",
        strip_padding(F.lower("line_text")).alias("cleaned"),
        F.length("line_text").alias("n_characters"),
        F.array_size(split_line("line_text")).alias("n_words"),
    )


LINE_SHAPES_SQL = f"""
    SELECT file_id, line_no, {sql.trimmed("lower(line_text)")} AS cleaned,
        length(line_text)::INT AS n_characters, len({sql.pieces(" ")})::INT AS n_words
    FROM text_lines
"""


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group word records by field 0 (`word`) and sum field 1 (`amount`)."""
    return keyed.group_sum(read_table(spark, data_dir, "word_records"), key=0, value=1)


GROUP_SUM_SQL = (
    "SELECT word, sum(amount)::BIGINT AS total FROM word_records GROUP BY word"
)


def word_count_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with punctuation as a delimiter, so `cat,` and `cat` are the same word."""
    return count_words(
        read_table(spark, data_dir, "text_lines"), PUNCTUATION_DELIMITERS
    )


WORD_COUNT_DELIMITERS_SQL = r"""
    SELECT word, count(*) AS count
    FROM (SELECT unnest(string_split_regex(lower(line_text), '[ \t,.;?!|\\]')) AS word
          FROM text_lines)
    WHERE word <> '' GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words in the archive, excluding stop words."""
    lines = read_table(spark, data_dir, "text_lines")
    return reports.top_words(lines, read_word_list(spark, data_dir, "stop"), k=100)


TOP_WORDS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank, word, count(*) AS count
    FROM {_ARCHIVE_WORDS} WHERE word NOT IN {sql.listed("stop")}
    GROUP BY word QUALIFY rank <= 100
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in each archive file."""
    return reports.top_words_per_file(read_table(spark, data_dir, "text_lines"), k=5)


TOP_WORDS_PER_FILE_SQL = f"""
    SELECT file_id,
        (row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, word))::INT AS rank,
        word, count(*) AS count
    FROM {_ARCHIVE_WORDS} GROUP BY file_id, word QUALIFY rank <= 5
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all archive words by frequency and compute their cumulative coverage of the text."""
    return reports.rank_coverage(read_table(spark, data_dir, "text_lines"))


WORD_RANK_COVERAGE_SQL = f"""
    SELECT word, count, row_number() OVER ranking AS rank,
        (sum(count) OVER ranking)::BIGINT AS running_count,
        sum(count) OVER ranking / sum(count) OVER () AS coverage
    FROM (SELECT word, count(*) AS count FROM {_ARCHIVE_WORDS} GROUP BY word)
    WINDOW ranking AS (ORDER BY count DESC, word)
"""


def folder_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, lines, words and distinct words in each archive folder."""
    return reports.folder_profile(read_table(spark, data_dir, "text_lines"))


FOLDER_WORD_PROFILE_SQL = f"""
    WITH by_line AS (
        SELECT folder, count(DISTINCT file_id) AS n_files, count(*) AS n_lines,
            count(*) FILTER (coalesce(len({sql.pieces(" ")}), 0) = 0) AS n_wordless
        FROM text_lines GROUP BY folder
    ), by_word AS (
        SELECT folder, word, count(*) AS count FROM {_ARCHIVE_WORDS} GROUP BY ALL
    )
    SELECT by_line.*, coalesce(sum(count), 0)::BIGINT AS n_words, count(word) AS n_distinct,
        count(*) FILTER (count = 1) AS n_once
    FROM by_line LEFT JOIN by_word ON by_line.folder IS NOT DISTINCT FROM by_word.folder
    GROUP BY ALL
"""


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams (adjacent word pairs within a line) in the archive."""
    return reports.count_pairs(read_table(spark, data_dir, "text_lines"))


WORD_PAIR_COUNT_SQL = f"""
    SELECT word, next_word, count(*) AS count,
        count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
    FROM (SELECT unnest(words) AS word, unnest(words[2:]) AS next_word
          FROM (SELECT {sql.pieces(" ")} AS words FROM text_lines))
    WHERE next_word NOTNULL GROUP BY word, next_word
"""


def file_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the words in each archive file."""
    return reports.file_word_weights(read_table(spark, data_dir, "text_lines"))


FILE_WORD_WEIGHTS_SQL = f"""
    WITH counts AS (SELECT file_id, word, count(*) AS count FROM {_ARCHIVE_WORDS} GROUP BY ALL)
    SELECT *, count(*) OVER (PARTITION BY word) AS n_files,
        count * ln((SELECT count(DISTINCT file_id) FROM counts) / n_files) AS weight
    FROM counts
"""


def vocabulary_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare archive word counts with the counts of trimmed feed words."""
    return reports.compare_vocabularies(
        tokenize(read_table(spark, data_dir, "text_lines")),
        tokenize(read_table(spark, data_dir, "feed_lines"), COMMA, trim=True),
    )


VOCABULARY_COMPARE_SQL = f"""
    WITH archive AS (SELECT word, count(*) AS n FROM {_ARCHIVE_WORDS} GROUP BY word),
    feed AS (
        SELECT word, count(*) AS n FROM {sql.explode_words("feed_lines", ",", trim=True)} GROUP BY word
    )
    SELECT word, coalesce(archive.n, 0) AS archive_count, coalesce(feed.n, 0) AS feed_count,
        (feed.n / sum(feed.n) OVER ()) / (archive.n / sum(archive.n) OVER ()) AS lift
    FROM archive FULL JOIN feed USING (word)
"""


def route_files_to_folders(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Route each delivered file to the archive folder whose saved word counts are most similar."""
    model_path = resolve_output_path(spark, save_to, "folder-words")
    routing.save_folder_words(read_table(spark, data_dir, "text_lines"), model_path)
    return routing.route_deliveries(
        read_table(spark, data_dir, "text_files"), model_path
    )


MOST_SIMILAR_FOLDERS_SQL = f"""
    WITH folders AS (
        SELECT folder, word, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY folder)) AS w
        FROM {sql.explode_words("text_lines")} WHERE folder NOTNULL GROUP BY folder, word
    ), files AS (
        SELECT delivery_id, word, count(*) AS n,
            count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY delivery_id)) AS w
        FROM {sql.explode_words(sql.explode_lines("text_files"))} GROUP BY delivery_id, word
    ), tied AS (
        SELECT delivery_id, folder, sum(files.w * folders.w) AS cosine
        FROM files JOIN folders USING (word) GROUP BY delivery_id, folder
        QUALIFY max(cosine) OVER (PARTITION BY delivery_id) - cosine <= 1e-12
    )
    SELECT delivery_id, coalesce(n, 0)::BIGINT AS n_words, folder, similarity
    FROM text_files
    LEFT JOIN (SELECT delivery_id, sum(n) AS n FROM files GROUP BY ALL) USING (delivery_id)
    LEFT JOIN (SELECT delivery_id, min(folder) AS folder, arg_min(cosine, folder) AS similarity
               FROM tied GROUP BY delivery_id) USING (delivery_id)
"""


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build persisted word counts for all delivered files, merging one day at a time."""
    totals = WordTotals(spark, scratch_path(spark, "word-totals"))
    return _load_daily_increments(totals, read_table(spark, data_dir, "text_files"))


WORD_COUNT_INCREMENTAL_SQL = f"""
    SELECT word, count(*) AS count, min({sql.utc("landed_at")})::DATE AS first_day,
        max({sql.utc("landed_at")})::DATE AS last_day
    FROM {sql.explode_words(sql.explode_lines("text_files"))} GROUP BY word
"""


def word_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build persisted word counts for the latest version of each file, one day at a time."""
    totals = CurrentWordTotals(spark, scratch_path(spark, "current-word-totals"))
    return _load_daily_increments(totals, read_table(spark, data_dir, "text_files"))


WORD_COUNT_REVISIONS_SQL = f"""
    WITH current_versions AS (
        FROM text_files QUALIFY
            row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, delivery_id DESC) = 1
    )
    SELECT word, count(*) AS count, count(DISTINCT file_path) AS n_files
    FROM {sql.explode_words(sql.explode_lines("current_versions"))} GROUP BY word
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per archive folder and overall."""
    return sketches.vocabulary_sizes(
        tokenize(read_table(spark, data_dir, "text_lines")), "folder"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words making up at least 0.1% of the archive) in bounded memory."""
    return sketches.frequent_words(
        tokenize(read_table(spark, data_dir, "text_lines")), 0.001
    )


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive counts of watchlist words from a saved Count-Min sketch."""
    sketch_path = scratch_path(spark, "word-summary")
    sketches.save_count_min_sketch(
        tokenize(read_table(spark, data_dir, "text_lines")), sketch_path
    )
    watchlist = normalize_word_list(read_word_list(spark, data_dir, "watch"))
    return sketches.estimate_word_counts(spark, sketch_path, watchlist)


def _load_daily_increments(
    totals: WordTotals | CurrentWordTotals, deliveries: DataFrame
) -> DataFrame:
    """Apply each daily load, replaying the last one to simulate a scheduler retry."""
    with daily_loads(deliveries, "landed_at") as loads:
        for day, daily_df in loads + loads[-1:]:
            totals.add(day.isoformat(), repartition_if_small(daily_df))
    return totals.read()
