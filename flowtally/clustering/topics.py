"""Cluster files into topics using TF-IDF vectors.

The vocabulary is limited to the `n_words` most frequent words. This bounds both the broadcast size
and the entries collected per file, regardless of the size of the corpus or the file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import DEFAULT_ROUNDS
from flowtally.clustering.nearest import NO_CLUSTER
from flowtally.clustering.vectors import cluster_vectors
from flowtally.operators.ranking import top_k, top_k_per_group
from flowtally.operators.side_input import SideInput
from flowtally.sources.scratch import materialize
from flowtally.words.counting import count_words
from flowtally.words.reports import count_files, most_frequent_first


class TopicModel:
    """A model of at most `k` topics, fitted by k-means on the files' TF-IDF vectors."""

    def __init__(
        self,
        lines: DataFrame,
        k: int = 8,
        n_words: int = 500,
        rounds: int = DEFAULT_ROUNDS,
    ):
        counts = materialize(count_words(lines, by=["file_id"]))
        totals = counts.groupBy("word").agg(F.sum("count").alias("count"))
        top_words = top_k(totals, most_frequent_first(), n_words)
        self._lines = lines
        self._vocabulary = SideInput(
            top_words.selectExpr("word", "rank - 1 AS index")
        ).for_join
        vectors = materialize(build_tfidf_vectors(counts, self._vocabulary))
        self._clustered = cluster_vectors(vectors, "file_id", n_words, k, rounds)

    def of_files(self) -> DataFrame:
        """Return each file's `cluster_id`: 1 to `k`, or `NO_CLUSTER` if its TF-IDF vector is zero."""
        files = self._lines.select("file_id").distinct()
        topics = self._clustered.select("file_id", "cluster_id")
        return files.join(topics, "file_id", "left").fillna({"cluster_id": NO_CLUSTER})

    def typical_words(self, n: int = 10) -> DataFrame:
        """Return each topic's top `n` words by `weight`, with the number of its files using each."""
        weights = (
            self._clustered.select("cluster_id", F.inline("vector"))
            .groupBy("cluster_id", "index")
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("n_files"))
            .join(self._vocabulary, "index")
        )
        top_words = top_k_per_group(
            weights, "cluster_id", [F.desc("weight"), "word"], n
        )
        return top_words.select("cluster_id", "rank", "word", "weight", "n_files")


def build_tfidf_vectors(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build each file's sparse, L2-normalized TF-IDF `vector` over a vocabulary of `word` and `index`.

    `counts` has `file_id`, `word` and `count` columns. Files with an all-zero vector are omitted.
    """
    vocab_counts = counts.join(vocabulary, "word")
    idf = SideInput(
        vocab_counts.groupBy("index")
        .agg(F.log(count_files(counts) / F.count("*")).alias("rarity"))
        .where(F.col("rarity") > 0)
    )
    weight = F.col("count") * F.col("rarity")

    def normalize_entry(entry: Column) -> Column:
        return entry.withField("weight", entry.weight / F.col("length"))

    return (
        vocab_counts.join(idf.for_join, "index")
        .groupBy("file_id")
        .agg(
            F.collect_list(F.struct("index", weight.alias("weight"))).alias("entries"),
            F.sqrt(F.sum(weight * weight)).alias("length"),
        )
        .select("file_id", F.transform("entries", normalize_entry).alias("vector"))
    )
