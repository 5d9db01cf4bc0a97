"""Scoring points with a saved model as they stream in."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from tributary.operators import ml
from tributary.plans.ml_jobs import fit_forest
from tributary.sources import points
from tributary.sources.tables import read_stream_table
from tributary.streaming.sinks import StreamPaths, read_batches, run_until_done, stream_paths, write_batch


def score_stream(
    spark: SparkSession, base: str, model_path: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``line_id, prediction`` of every scoring line that has arrived, by the forest saved at ``model_path``.

    Predictions and invalid lines are appended to tables under ``paths.output``.
    Called again with the same ``paths``, the stream goes on where it ended.
    """
    model = RandomForestClassificationModel.load(model_path)

    def score(batch: DataFrame, batch_id: int) -> None:
        parsed = points.feature_points(batch)
        write_batch(points.quarantine(parsed), batch_id, paths.sub("rejected"))
        known = ml.with_vector(points.valid(parsed).select("line_id", "features"), points.N_LABELED_FEATURES)
        write_batch(ml.hard_vote(model, known).select("line_id", "prediction"), batch_id, paths.sub("predictions"))

    query = (
        read_stream_table(spark, base, "labeled_point_lines", max_files_per_trigger)
        .writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(score)
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)
    return read_batches(spark, paths.sub("predictions"), "line_id long, prediction double").select("line_id", "prediction")


def train_and_score_stream(spark: SparkSession, base: str) -> DataFrame:
    """Fit the forest on the training lines once, save it, and score the other lines with the saved model as they stream in."""
    paths = stream_paths(spark, "forest_scores")
    model_path = paths.sub("model")
    fit_forest(spark, base).save(model_path)
    return score_stream(spark, base, model_path, paths)
