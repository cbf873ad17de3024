"""Preparing the wide song table: quarantine, labels and feature vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlyard.functions import labels
from mlyard.functions.keys import fold_of, split_side
from mlyard.operators.quarantine import missing
from mlyard.sources.tables import TIMBRE_FEATURES


def features_complete(columns: list[str] = TIMBRE_FEATURES) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def song_is_valid(columns: list[str] = TIMBRE_FEATURES) -> Column:
    """A song can train a model: known, non-zero year and no null feature."""
    return labels.known_year("year") & features_complete(columns)


def valid_songs(songs: DataFrame) -> DataFrame:
    """Rows fit for modelling; repeats stay, as the source delivers them."""
    return songs.filter(song_is_valid())


def song_problems(columns: list[str] = TIMBRE_FEATURES) -> list[Column]:
    """What keeps a song from training a model, for ``quarantine.checked``."""
    return [F.when(~labels.known_year("year"), F.lit("unknown year")), missing(columns)]


def feature_array(columns: list[str] = TIMBRE_FEATURES) -> Column:
    """The features as one array in source order; null when any is null."""
    return F.when(features_complete(columns), F.array(*[F.col(c).cast("double") for c in columns]))


def assemble(df: DataFrame, columns: list[str] = TIMBRE_FEATURES, output: str = "features") -> DataFrame:
    """Pack feature columns into an ``ml`` vector (rows must be null-free)."""
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid="error").transform(df)


def with_split(df: DataFrame, key: str, seed: int = 11) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``fold`` (0-2, meaningful on 'train')."""
    return df.withColumn("split", split_side(key, seed)).withColumn("fold", fold_of(key, seed))


def prepared_songs(songs: DataFrame, label: Column, seed: int = 11) -> DataFrame:
    """Valid songs with ``label``, an assembled ``features`` vector, split and fold."""
    return labelled_songs(valid_songs(songs), label, seed)


def labelled_songs(valid: DataFrame, label: Column, seed: int = 11) -> DataFrame:
    """The same for songs that are known to be valid."""
    return with_split(assemble(valid.withColumn("label", label)), "song_id", seed).select("song_id", "year", "label", "features", "split", "fold")
