"""A nearest-centroid classifier: one centre per class, learned from labelled points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import filter_valid_points
from flowtally.clustering.nearest import with_nearest
from flowtally.functions.geometry import is_valid_point
from flowtally.operators.ranking import rank_all
from flowtally.operators.side_input import fits_in_broadcast
from flowtally.operators.skew import look_up

_MODEL_SCHEMA = "id INT, label STRING, x DOUBLE, y DOUBLE, n BIGINT"


def train(points: DataFrame, label_col: str, model_path: str) -> None:
    """Compute and save the centroid of each class, ignoring invalid and unlabelled points."""
    centres = (
        filter_valid_points(points)
        .where(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("label"))
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n"))
    )
    # Assign ids in label order so that ties resolve to the first label.
    model = rank_all(centres, ["label"], "n").withColumn(
        "id", F.col("rank").cast("int")
    )
    model.select("id", "label", "x", "y", "n").write.parquet(model_path)


def predict(points: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted`: the label of the nearest class centroid, or null for an invalid point."""
    model = points.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_path)
    label_lookup = model.selectExpr("id AS _class", "label AS predicted")
    assignments = with_nearest(
        points, model.drop("label"), label="_class", distance="_distance"
    )
    return (
        look_up(assignments, label_lookup, "_class", fits_in_broadcast(label_lookup))
        .withColumn("predicted", F.when(is_valid_point(), F.col("predicted")))
        .drop("_class", "_distance")
    )
