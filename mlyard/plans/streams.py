"""Streaming jobs run to completion over the tables in a folder.

Each job streams the table file, drains it (``availableNow``) and returns the
result table it wrote. Models are fitted and saved first by the batch jobs,
then loaded by the stream, as a deployed scorer would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mlyard.plans import census as census_jobs
from mlyard.plans import shots as shot_jobs
from mlyard.plans import songs as song_jobs
from mlyard.session import fresh_path, table_path
from mlyard.sources.tables import read_table
from mlyard.streaming import scoring
from mlyard.streaming import shots as shot_stream
from mlyard.streaming.ad_load import ad_load, follow_ad_load
from mlyard.streaming.common import StreamPaths


def ingest_shots_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving shots, malformed ones quarantined, one row per shot from its earliest copy."""
    paths = StreamPaths.under(fresh_path(spark, "shot-ingest"))
    log = shot_stream.ingest_shots(spark, table_path(folder, "tv_shots"), paths)
    return shot_stream.standing(spark.read.parquet(log)).select(*shot_stream.OUT_COLUMNS)


def stream_assign_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving shots assigned to the saved k-means clusters, each shot once."""
    prepared, _, model_path = shot_jobs.save_kmeans(spark, folder)
    prepared.unpersist()
    paths = StreamPaths.under(fresh_path(spark, "shot-assign"))
    log = shot_stream.assign_shots(spark, table_path(folder, "tv_shots"), model_path, paths)
    return shot_stream.standing(spark.read.parquet(log)).select("shot_id", "received_at", "cluster")


def channel_ad_load_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving shots added up to each channel's daily share of airtime spent on commercials."""
    base = fresh_path(spark, "ad-load")
    channels = read_table(spark, folder, "tv_channels")
    revisions = follow_ad_load(spark, table_path(folder, "tv_shots"), channels, StreamPaths.under(base), f"{base}/revisions")
    return ad_load(spark.read.parquet(revisions), channels)


def stream_score_census(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving census rows scored by the saved encoder-and-logistic chain."""
    _, chain_path = census_jobs.fit_chain(spark, folder)
    paths = StreamPaths.under(fresh_path(spark, "census-score"))
    out = scoring.score_census(spark, table_path(folder, "census_records"), chain_path, paths)
    return spark.read.parquet(out)


def stream_score_timbre(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving songs scored by the saved ridge year model."""
    prepared = song_jobs.year_prepared(spark, folder)
    model = song_jobs.fit_year_ridge(prepared)
    prepared.unpersist()
    model_path = fresh_path(spark, "year-ridge")
    model.write().save(model_path)
    paths = StreamPaths.under(fresh_path(spark, "song-score"))
    out = scoring.score_songs(spark, table_path(folder, "song_timbre"), model_path, paths)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- expected results in SQL

CHANNEL_AD_LOAD_SQL = (
    f"WITH s AS (SELECT f.*, c.code, c.utc_offset_minutes, CASE WHEN idx[1] = 1 THEN val[1] ELSE 0.0 END AS frames FROM "
    f"(SELECT DISTINCT ON (shot_id) * FROM tv_shots WHERE {shot_jobs.WELL_FORMED_SQL} ORDER BY shot_id, received_at) f "
    "LEFT JOIN tv_channels c USING (channel_id)), "
    "d AS (SELECT channel_id, code, label, frames, "
    "CAST(epoch_ms(CAST(epoch_ms(aired_at) + 60000 * coalesce(utc_offset_minutes, 0) AS BIGINT)) AS DATE) AS local_date FROM s) "
    "SELECT channel_id, local_date, code, count(*) AS n_shots, sum(frames) AS frames, "
    "sum(CASE WHEN label = 1.0 THEN frames ELSE 0.0 END) AS ad_frames, "
    "CASE WHEN sum(frames) <> 0 THEN sum(CASE WHEN label = 1.0 THEN frames ELSE 0.0 END) / sum(frames) END AS ad_share "
    "FROM d GROUP BY channel_id, local_date, code"
)
