"""Validation that keeps what it rejects.

``checked`` reads its input once and writes it once, with a column that says
what is wrong with a row. Sound and quarantined rows lie in two partitions of
that table, so the job goes on with the sound ones and nobody reads the others
again until somebody looks into them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.session import fresh_path

SOUND, QUARANTINE = "sound", "quarantine"


@dataclass(frozen=True)
class Checked:
    """Both parts of a checked table, below ``path``; together they hold every input row."""

    rows: DataFrame
    quarantine: DataFrame
    path: str


def missing(columns: list[str]) -> Column:
    """'missing a, b' for the columns that are null, or null when all are there."""
    absent = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    return F.when(F.size(absent) > 0, F.concat(F.lit("missing "), F.array_join(absent, ", ")))


def checked(df: DataFrame, problems: list[Column], path: str | None = None) -> Checked:
    """Store ``df`` with its problems and split it into sound and quarantined rows.

    Each of ``problems`` is a text that says what is wrong, or null. A row with
    none is sound; the others keep all their columns and get ``problem``. The
    table is written to ``path``, which must not exist yet, or to a new folder
    below the session's shared one.
    """
    path = path or fresh_path(df.sparkSession, "checked")
    problem = F.concat_ws("; ", *problems)
    marked = df.withColumn("problem", F.when(problem != "", problem))
    marked = marked.withColumn("part", F.when(F.col("problem").isNull(), SOUND).otherwise(QUARANTINE))
    marked.write.partitionBy("part").parquet(path)
    return _parts(df.sparkSession.read.schema(marked.schema).parquet(path), path)


def reopen(spark: SparkSession, path: str) -> Checked:
    """Both parts of a table that a job checked before."""
    return _parts(spark.read.parquet(path), path)


def _parts(stored: DataFrame, path: str) -> Checked:
    part = lambda name: stored.where(F.col("part") == name).drop("part")
    return Checked(rows=part(SOUND).drop("problem"), quarantine=part(QUARANTINE), path=path)
