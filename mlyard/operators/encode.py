"""Categorical encoding of the census table.

Level discovery is one aggregation over an unpivoted view of the categorical
columns. Sparse codes join the ranked levels as a table, so a column may have
any number of them. The wide indicator table, which has a column for each
level, is a single projection of equality tests.

``DummyCoder`` is a persistable ``Estimator``: it learns (or is given) the
levels per column and drops one baseline level plus an unknown marker, like
classic dummy coding. Unseen, baseline, marker and null values all encode as
zeros.
"""

from __future__ import annotations

import json
import re

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlyard.functions.labels import stripped
from mlyard.session import fresh_path
from mlyard.sources.tables import CENSUS_CATEGORICAL

# Baseline level left out of each categorical column's indicators.
BASELINES = {
    "workclass": "Federal-gov",
    "marital_status": "Never-married",
    "occupation": "Adm-clerical",
    "relationship": "Not-in-family",
    "race": "White",
    "sex": "Male",
    "native_country": "Cuba",
}
UNKNOWN = "?"
# Columns whose unknown marker is also left out.
UNKNOWN_DROPPED = ["workclass", "occupation", "native_country"]

# The indicator levels of the exported census table, in export order
# (levels sorted within each column, baseline and unknown marker removed).
EXPORT_LEVELS = {
    "workclass": ["Local-gov", "Never-worked", "Private", "Self-emp-inc", "Self-emp-not-inc", "State-gov",
                  "Without-pay"],
    "marital_status": ["Divorced", "Married-AF-spouse", "Married-civ-spouse", "Married-spouse-absent", "Separated",
                       "Widowed"],
    "occupation": ["Armed-Forces", "Craft-repair", "Exec-managerial", "Farming-fishing", "Handlers-cleaners",
                   "Machine-op-inspct", "Other-service", "Priv-house-serv", "Prof-specialty", "Protective-serv",
                   "Sales", "Tech-support", "Transport-moving"],
    "relationship": ["Husband", "Other-relative", "Own-child", "Unmarried", "Wife"],
    "race": ["Amer-Indian-Eskimo", "Asian-Pac-Islander", "Black", "Other"],
    "sex": ["Female"],
    "native_country": ["Cambodia", "Canada", "China", "Columbia", "Dominican-Republic", "Ecuador", "El-Salvador",
                       "England", "France", "Germany", "Greece", "Guatemala", "Haiti", "Holand-Netherlands",
                       "Honduras", "Hong", "Hungary", "India", "Iran", "Ireland", "Italy", "Jamaica", "Japan", "Laos",
                       "Mexico", "Nicaragua", "Outlying-US(Guam-USVI-etc)", "Peru", "Philippines", "Poland",
                       "Portugal", "Puerto-Rico", "Scotland", "South", "Taiwan", "Thailand", "Trinadad&Tobago",
                       "United-States", "Vietnam", "Yugoslavia"],
}


def indicator_name(column: str, level: str) -> str:
    """``<column>_<level>`` with every run of non-alphanumerics turned into one ``_``."""
    clean = re.sub(r"[^0-9A-Za-z]+", "_", level).strip("_")
    return f"{column}_{clean}"


def unpivot(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """(keep..., column, value) with one row per input row and column."""
    return df.unpivot(keep, columns, "column", "value")


def level_counts(df: DataFrame, columns: list[str] = CENSUS_CATEGORICAL) -> DataFrame:
    """(column, level, n_rows) of trimmed non-null values; case is kept.

    A partial aggregation runs before the shuffle, so a level held by most rows
    costs one row per map task.
    """
    long = unpivot(df.select(*columns), columns, []).select("column", stripped("value").alias("level"))
    return long.filter(F.col("level").isNotNull()).groupBy("column", "level").agg(F.count(F.lit(1)).alias("n_rows"))


def ranked_levels(counts: DataFrame) -> DataFrame:
    """Add ``position``: 1-based rank of the level within its column in code-point order.

    The levels are sorted over range partitions and written, and each partition
    is ranked by itself. The partitions' sizes, one row for each and column,
    tell how many levels precede. So a vocabulary of any size is ranked in parallel.
    """
    path = fresh_path(counts.sparkSession, "levels")
    counts.repartitionByRange("column", "level").withColumn("part", F.spark_partition_id()).write.parquet(path)
    dealt = counts.sparkSession.read.parquet(path)
    sizes = dealt.groupBy("column", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("column", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("column", "part").orderBy("level"))
    ranked = dealt.withColumn("here", here).join(F.broadcast(offsets), ["column", "part"])
    return ranked.withColumn("position", F.col("here") + F.col("before")).drop("part", "here", "before")


def approx_distinct_levels(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """(column, approx_distinct) of trimmed non-null values, one pass, HyperLogLog++."""
    wide = df.agg(*[F.approx_count_distinct(stripped(c), rsd).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("approx_distinct"))
                     for c in columns])
    return wide.select(F.inline(rows))


def collect_vocabulary(counts: DataFrame) -> dict[str, list[str]]:
    """Sorted levels per column, for encodings that make one column of each level."""
    vocab: dict[str, list[str]] = {}
    for r in counts.select("column", "level").collect():
        vocab.setdefault(r["column"], []).append(r["level"])
    return {c: sorted(v) for c, v in vocab.items()}


def retained(vocab: dict[str, list[str]], baselines: dict[str, str] = BASELINES,
             unknown_dropped: list[str] = UNKNOWN_DROPPED) -> dict[str, list[str]]:
    """Levels kept as indicators: all but the baseline and, where listed, the marker."""
    out = {}
    for col, levels in vocab.items():
        drop = {baselines.get(col)}
        if col in unknown_dropped:
            drop.add(UNKNOWN)
        out[col] = [lv for lv in levels if lv not in drop]
    return out


def retained_levels(counts: DataFrame, baselines: dict[str, str] = BASELINES,
                    unknown_dropped: list[str] = UNKNOWN_DROPPED) -> DataFrame:
    """The same choice as ``retained`` on a table of levels."""
    dropped = F.lit(False)
    for c, level in baselines.items():
        out = [level, UNKNOWN] if c in unknown_dropped else [level]
        dropped = dropped | ((F.col("column") == c) & F.col("level").isin(out))
    return counts.filter(~dropped)


def sparse_codes(df: DataFrame, key: str, counts: DataFrame, columns: list[str] = CENSUS_CATEGORICAL) -> DataFrame:
    """(key, column, position, n_levels): each row's single active indicator per column.

    ``counts`` holds the levels (column, level) that have an indicator. They are
    written to the shared folder first: the planner then knows their true size
    when it picks the join, and can split a level that most rows hold.
    """
    path = fresh_path(df.sparkSession, "levels")
    ranked_levels(counts).select("column", "level", F.col("position").cast("int")).write.parquet(path)
    levels = df.sparkSession.read.parquet(path)
    sizes = levels.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("n_levels"))
    long = unpivot(df.select(key, *columns), columns, [key]).select(key, "column", stripped("value").alias("level"))
    coded = long.join(levels, ["column", "level"], "left").join(F.broadcast(sizes), "column", "left")  # a row for each column
    return coded.select(key, "column", "position", F.coalesce("n_levels", F.lit(0)).alias("n_levels"))


def indicator_columns(vocab: dict[str, list[str]]) -> list[Column]:
    """One 0/1 int column per (column, level): trimmed value equals the level exactly."""
    cols = []
    for c, levels in vocab.items():
        trimmed = stripped(F.col(c))
        for lv in levels:
            cols.append(F.coalesce((trimmed == F.lit(lv)).cast("int"), F.lit(0)).alias(indicator_name(c, lv)))
    return cols


class _CoderParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "categorical columns to encode", TypeConverters.toListString)
    levelsJson = Param(Params._dummy(), "levelsJson", "JSON map of column -> indicator levels",
                       TypeConverters.toString)
    baselinesJson = Param(Params._dummy(), "baselinesJson", "JSON map of column -> baseline level",
                          TypeConverters.toString)
    unknownDropped = Param(Params._dummy(), "unknownDropped", "columns whose unknown marker is dropped",
                           TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector of numbers and indicators", TypeConverters.toString)
    numericCols = Param(Params._dummy(), "numericCols", "numeric columns placed before the indicators",
                        TypeConverters.toListString)


class DummyCoder(Estimator, _CoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns indicator levels per column; ``levelsJson`` fixes them instead.

    ``fit`` runs one aggregation for the vocabulary; the fitted model encodes
    with a single projection and assembles numbers plus indicators into
    ``outputCol`` when that is set.
    """

    @keyword_only
    def __init__(self, inputCols=None, levelsJson=None, baselinesJson=None, unknownDropped=None,
                 outputCol=None, numericCols=None):
        super().__init__()
        self._setDefault(inputCols=CENSUS_CATEGORICAL, baselinesJson=json.dumps(BASELINES),
                         unknownDropped=UNKNOWN_DROPPED, numericCols=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "DummyCoderModel":
        cols = self.getOrDefault(self.inputCols)
        if self.isSet(self.levelsJson):
            levels = json.loads(self.getOrDefault(self.levelsJson))
        else:
            vocab = collect_vocabulary(level_counts(dataset, cols))
            levels = retained({c: vocab.get(c, []) for c in cols}, json.loads(self.getOrDefault(self.baselinesJson)),
                              self.getOrDefault(self.unknownDropped))
        model = DummyCoderModel(inputCols=cols, levelsJson=json.dumps(levels),
                                numericCols=self.getOrDefault(self.numericCols))
        if self.isSet(self.outputCol):
            model._set(outputCol=self.getOrDefault(self.outputCol))
        return model


class DummyCoderModel(Model, _CoderParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, levelsJson=None, baselinesJson=None, unknownDropped=None,
                 outputCol=None, numericCols=None):
        super().__init__()
        self._setDefault(numericCols=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def levels(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.levelsJson))

    def feature_names(self) -> list[str]:
        names = list(self.getOrDefault(self.numericCols))
        for c, lv in self.levels().items():
            names += [indicator_name(c, x) for x in lv]
        return names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inds = indicator_columns(self.levels())
        names = [indicator_name(c, x) for c, lv in self.levels().items() for x in lv]
        clash = [n for n in names if n in dataset.columns]
        if clash:
            raise ValueError(f"indicator names clash with input columns: {clash}")
        out = dataset.select("*", *inds)
        if self.isSet(self.outputCol):
            parts = [F.col(c).cast("double") for c in self.getOrDefault(self.numericCols)]
            parts += [F.col(n).cast("double") for n in names]
            from pyspark.ml.functions import array_to_vector

            out = out.withColumn(self.getOrDefault(self.outputCol), array_to_vector(F.array(*parts)))
        return out


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop named columns; a name that does not exist is an error, not a no-op."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*columns)


def attach_block(df: DataFrame, block: DataFrame, key: str) -> DataFrame:
    """Left join of a one-row-per-key block; name clashes are an error.

    The block is built from the same table, so it is as large as the data:
    the join is left to the planner (sort-merge or AQE broadcast), never
    forced to broadcast.
    """
    clash = [c for c in block.columns if c != key and c in df.columns]
    if clash:
        raise ValueError(f"attached columns clash with existing ones: {clash}")
    return df.join(block, key, "left")
