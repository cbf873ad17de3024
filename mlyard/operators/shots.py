"""Preparing broadcast-shot vectors: quarantine, one row per shot, normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlyard.functions import sparse
from mlyard.sources.tables import SHOT_WIDTH


def shot_problems(width: int = SHOT_WIDTH) -> list[Column]:
    """What makes a row no sparse vector, for ``quarantine.checked``."""
    return [
        F.when(sparse.well_formed("idx", "val", width), F.lit(None).cast("string"))
        .when(F.col("idx").isNull() | F.col("val").isNull(), F.lit("no features"))
        .when(F.size("idx") != F.size("val"), F.format_string("%d indices for %d values", F.size("idx"), F.size("val")))
        .otherwise(F.lit(f"null entries, or indices that do not ascend within 1 to {width}"))
    ]


def distinct_valid(df: DataFrame, width: int = SHOT_WIDTH, extra: list[str] | None = None) -> DataFrame:
    """One well-formed row per shot_id with 0-based ``indices`` and ``values``.

    Copies of a shot carry the same features, so any copy will do; the
    de-duplication is a hash aggregate with a map-side partial step, so even a
    shot re-sent very many times shuffles one row per map task.
    """
    return distinct(df.filter(sparse.well_formed("idx", "val", width)), extra)


def distinct(valid: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The same for rows that are known to be well-formed."""
    keep = extra or []
    one = valid.groupBy("shot_id").agg(*[F.first(c).alias(c) for c in ["idx", "val"] + keep])
    return one.select("shot_id", *keep, sparse.zero_based("idx").alias("indices"), F.col("val").alias("values"))


def l2_normalized(df: DataFrame) -> DataFrame:
    return df.withColumn("values", sparse.l2_normalize("values"))


def max_normalized(df: DataFrame) -> DataFrame:
    return df.withColumn("values", sparse.max_normalize("values"))


def with_vector(df: DataFrame, width: int = SHOT_WIDTH, output: str = "features") -> DataFrame:
    """Add the ``ml`` sparse vector built from (indices, values)."""
    return df.withColumn(output, sparse.sparse_vector(width)("indices", "values"))


def unit_vectors(valid: DataFrame, width: int = SHOT_WIDTH, extra: list[str] | None = None) -> DataFrame:
    """The clustering input: distinct shots scaled to unit length, as vectors."""
    return with_vector(l2_normalized(distinct(valid, extra)), width)


def feature_profile(prepared: DataFrame) -> DataFrame:
    """Per 0-based index: shots using it, and the sum and maximum of its values.

    ``posexplode`` keeps the work per row; the group-by on index (at most the
    width) is pre-aggregated map-side.
    """
    long = prepared.select(F.explode(F.arrays_zip("indices", "values")).alias("e"))
    return long.groupBy(F.col("e.indices").alias("index")).agg(
        F.count(F.lit(1)).alias("n_shots"),
        F.sum("e.values").alias("total"),
        F.max("e.values").alias("max"),
    )
