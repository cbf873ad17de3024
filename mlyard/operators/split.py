"""Keyed train/test split and cross-validation folds as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlyard.functions.keys import fold_of, split_side


def keyed_split(df: DataFrame, key: str, seed: int = 11) -> DataFrame:
    """One row per distinct key with its side, 'train' or 'test'.

    Distinct keys come from a partial-then-final aggregation, so a key repeated
    many times is collapsed map-side before the shuffle.
    """
    return df.select(key).distinct().select(F.col(key), split_side(key, seed).alias("split"))


def fold_assign(df: DataFrame, key: str, seed: int = 11, n_folds: int = 3) -> DataFrame:
    """One row per distinct training key with its fold."""
    train = keyed_split(df, key, seed).filter(F.col("split") == "train")
    return train.select(F.col(key), fold_of(key, seed, n_folds).alias("fold"))


def split_balance(prepared: DataFrame) -> DataFrame:
    """Rows and positives per (split, fold); test rows carry a null fold.

    ``single_class`` flags a part that cannot be scored by AUC.
    """
    part = prepared.select(
        "split",
        F.when(F.col("split") == "train", F.col("fold")).cast("int").alias("fold"),
        "label",
    )
    agg = part.groupBy("split", "fold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("bigint").alias("positives"),
    )
    return agg.withColumn(
        "single_class", (F.col("positives") == 0) | (F.col("positives") == F.col("n_rows"))
    ).select("split", "fold", "n_rows", "positives", "single_class")


def require_two_classes(prepared: DataFrame) -> None:
    """Refuse to tune when a training fold holds only one class.

    A single-class test side is allowed: its AUC is reported as null.
    """
    bad = split_balance(prepared).filter("single_class AND split = 'train'").collect()
    if bad:
        parts = ", ".join(f"{r['split']}/{r['fold']}" for r in bad)
        raise ValueError(f"single-class parts cannot be scored by AUC: {parts}")
