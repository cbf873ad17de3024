"""Loading the raw tables with only the columns a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mlyard.session import table_path

# Timbre feature names in source order: 12 averages, then 78 covariances.
AVG_COLUMNS = [f"avg{i:02d}" for i in range(1, 13)]
COV_COLUMNS = [f"cov{i:02d}" for i in range(1, 79)]
TIMBRE_FEATURES = AVG_COLUMNS + COV_COLUMNS

CENSUS_NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CENSUS_CATEGORICAL = [
    "workclass",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
]
CENSUS_COLUMNS = [
    "person_id",
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "income",
]

SHOT_WIDTH = 4125


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``folder/name.parquet``; selecting ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def songs(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    cols = ["song_id", "year"] + TIMBRE_FEATURES + (extra or [])
    return read_table(spark, folder, "song_timbre", cols)


def census(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "census_records", CENSUS_COLUMNS)


def shots(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    cols = ["shot_id", "idx", "val"] + (extra or [])
    return read_table(spark, folder, "tv_shots", cols)
