"""Route delivered files to archive folders by the cosine similarity of their word counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.text import replace_line_breaks
from flowtally.operators.ranking import rank_all
from flowtally.operators.side_input import fits_in_broadcast
from flowtally.operators.skew import join_skewed, look_up
from flowtally.sources.scratch import materialize
from flowtally.words.counting import count_words

# Similarities within this tolerance are tied, so summation order cannot affect the result.
TIE_TOLERANCE = 1e-12

_MODEL_SCHEMA = "folder STRING, word STRING, count BIGINT"
_COUNT_AND_NORM_EXPRS = (
    "sum(count) AS n_words",
    "sqrt(sum(double(count) * count)) AS norm",
)


def save_folder_words(lines: DataFrame, model_path: str) -> None:
    """Save the word counts of each `folder`, ignoring lines with a null folder."""
    count_words(lines.where("folder IS NOT NULL"), by=["folder"]).write.parquet(
        model_path
    )


def route_deliveries(deliveries: DataFrame, model_path: str) -> DataFrame:
    """Return each delivery's `n_words`, most similar model `folder` and cosine `similarity`.

    Ties are broken by folder name, ascending. `folder` and `similarity` are null if the delivery
    has no words in common with any folder.
    """
    model = deliveries.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_path)
    folder_stats = model.groupBy("folder").agg(*map(F.expr, _COUNT_AND_NORM_EXPRS))
    folders = materialize(
        rank_all(folder_stats, ["folder"], "n_words").select("folder", "rank", "norm")
    )
    can_broadcast = fits_in_broadcast(folders)
    weights = look_up(model, folders, "folder", can_broadcast).selectExpr(
        "word", "rank", "count / norm AS weight"
    )

    texts = deliveries.select(
        "delivery_id", replace_line_breaks("file_text").alias("line_text")
    )
    counts = materialize(count_words(texts, by=["delivery_id"]))
    matched_weights = weights.join(
        counts.groupBy("word").agg(F.count("*").alias("n_users")), "word"
    )
    dot_products = (
        join_skewed(counts, matched_weights, "word", "n_users")
        .groupBy("delivery_id", "rank")
        .agg(F.expr("sum(count * weight) AS product"))
    )
    similarities = (
        deliveries.select("delivery_id")
        .join(
            counts.groupBy("delivery_id").agg(*map(F.expr, _COUNT_AND_NORM_EXPRS)),
            "delivery_id",
            "left",
        )
        .join(dot_products, "delivery_id", "left")
        .withColumn("similarity", F.col("product") / F.col("norm"))
        .fillna(0, ["n_words", "rank"])
    )
    gap_to_best = F.max("similarity").over(Window.partitionBy("delivery_id")) - F.col(
        "similarity"
    )
    row_number = F.row_number().over(
        Window.partitionBy("delivery_id").orderBy("is_behind", "rank")
    )
    ranked = similarities.withColumn(
        "is_behind", gap_to_best > TIE_TOLERANCE
    ).withColumn("place", row_number)
    best_matches = look_up(
        ranked.where("place = 1"), folders.drop("norm"), "rank", can_broadcast
    )
    return best_matches.select("delivery_id", "n_words", "folder", "similarity")
