"""Scoring arriving census and song rows with models fitted beforehand."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mlyard.operators.songs import assemble, features_complete
from mlyard.plans.census import encodable
from mlyard.sources.tables import TIMBRE_FEATURES
from mlyard.streaming.common import StreamPaths, drain, read_stream, to_parquet

CENSUS_SCHEMA = ("person_id bigint, age int, workclass string, fnlwgt int, education string, education_num int, "
                 "marital_status string, occupation string, relationship string, race string, sex string, "
                 "capital_gain int, capital_loss int, hours_per_week int, native_country string, income string")
SONG_SCHEMA = "song_id bigint, artist_id bigint, year int, " + ", ".join(f"{c} double" for c in TIMBRE_FEATURES)


def score_census(spark: SparkSession, source: str, chain_path: str, paths: StreamPaths,
                 max_files: int | None = None) -> str:
    """Apply a saved encoder-and-logistic chain to arriving census rows."""
    chain = PipelineModel.load(chain_path)
    stream = read_stream(spark, source, CENSUS_SCHEMA, max_files)
    ok = encodable(stream)
    scored = chain.transform(stream.filter(ok)).select(
        "person_id", vector_to_array("probability")[1].alias("probability"), "prediction")
    q1 = to_parquet(stream.filter(~ok), paths.quarantine, paths.checkpoint, "quarantine")
    q2 = to_parquet(scored, paths.output, paths.checkpoint, "output")
    drain(q1, q2)
    return paths.output


def score_songs(spark: SparkSession, source: str, model_path: str, paths: StreamPaths,
                max_files: int | None = None) -> str:
    """Predict the release year of arriving songs with a saved linear model."""
    model = LinearRegressionModel.load(model_path)
    stream = read_stream(spark, source, SONG_SCHEMA, max_files)
    ok = features_complete(TIMBRE_FEATURES)
    scored = model.setFeaturesCol("features").transform(assemble(stream.filter(ok))).select(
        "song_id", F.col("prediction").alias("prediction"))
    q1 = to_parquet(stream.filter(~ok), paths.quarantine, paths.checkpoint, "quarantine")
    q2 = to_parquet(scored, paths.output, paths.checkpoint, "output")
    drain(q1, q2)
    return paths.output
