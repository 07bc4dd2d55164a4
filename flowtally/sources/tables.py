"""Schemas and readers for the standard tables, stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "text_lines": "file_id BIGINT, line_no BIGINT, folder STRING, line_text STRING",
    "text_files": "delivery_id BIGINT, file_path STRING, landed_at TIMESTAMP, file_text STRING",
    "feed_lines": (
        "line_id BIGINT, sender_id BIGINT, port INT, arrived_at TIMESTAMP, sent_at TIMESTAMP, "
        "line_text STRING"
    ),
    "word_records": "word STRING, amount INT, arrived_at TIMESTAMP",
    "word_lists": "list_name STRING, word STRING",
    "points": (
        "point_id BIGINT, origin_id BIGINT, arrived_at TIMESTAMP, x DOUBLE, y DOUBLE, "
        "hand_label STRING"
    ),
    "point_lines": "point_file_id BIGINT, line_no BIGINT, line_text STRING",
    "centroids": "set_name STRING, id INT, x DOUBLE, y DOUBLE",
    "centroid_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the input would use at most half of the cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() * 2 <= n_cores else df


def read_centre_set(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read a named set of centroids with columns `id`, `x` and `y`."""
    centroids = read_table(spark, data_dir, "centroids")
    return centroids.where(F.col("set_name") == set_name).select("id", "x", "y")


def read_word_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read a manually maintained word list as a `word` column, without normalization."""
    word_lists = read_table(spark, data_dir, "word_lists")
    return word_lists.where(F.col("list_name") == list_name).select("word")
