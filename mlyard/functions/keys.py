"""Repeatable keyed draws.

A row's side of the split and its fold depend only on its key and a seed:
the first 32 bits of ``md5("<seed>:<key>")`` scaled to [0, 1). Copies of a
key always land together, and the draw is the same on any partitioning,
row order or engine that has MD5 (the same value is reproducible in SQL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_SHARE = 0.6
DEFAULT_SEED = 11
N_FOLDS = 3


def unit_draw(key: Column | str, salt: str) -> Column:
    """Uniform value in [0, 1) from ``md5(salt + key)``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_side(key: Column | str, seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'train' for about ``train_share`` of keys, 'test' for the rest."""
    return F.when(unit_draw(key, f"{seed}:") < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: Column | str, seed: int = DEFAULT_SEED, n_folds: int = N_FOLDS) -> Column:
    """Fold 0..n_folds-1, drawn with its own salt so it is independent of the split."""
    return F.floor(unit_draw(key, f"{seed}:fold:") * F.lit(n_folds)).cast("int")
