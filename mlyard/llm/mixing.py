"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlyard.llm.common import stored, table, words

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is used this many times at most.
MAX_EPOCHS = 3
SEED = 17
#: Documents of one source whose running sum is taken in one task.
ROWS_PER_RANGE = 10_000


def weight_by_order(weights: tuple[float, ...] = WEIGHTS) -> Column:
    """A weight for each row of a table of sources: by code point, null last, repeating."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))


def targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and ``weight``.

    The targets share the sum of all sizes by weight. No target exceeds
    ``max_epochs`` times its source; the excess of capped sources goes to the
    others by weight until none is above its cap. With sources in order of
    cap by weight, the capped ones come first, so the level that the others
    reach follows from running sums. The table has one row for each source.
    """
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    cap = F.col("source_size") * F.lit(float(max_epochs))
    ranked = sources.withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", rest / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.col("level"))).over(every)
    filled = F.least("cap", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return levels.withColumn("target", filled).drop("cap", "full_at", "level")


def mix(docs: DataFrame, weight: Column | None = None, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has doc_id, source and size. Returned are these columns with
    source_size, target and ``copies``. A source with target ``q`` times its
    size gives every document ``floor(q)`` times, and once more the documents
    that come first in a seeded random order until their sizes reach the rest.
    So the words taken miss the target by half a document at most, and no
    document is taken more than ``max_epochs`` times.

    The running sums are taken over ranges of the random order, and a table
    of range sums joins them; a source with most of the rows is thus spread
    over many tasks. Null sources form a source of their own, the last in
    order; documents of size 0 are taken ``floor(q)`` times; repeated rows are
    separate documents. Repeated runs agree.
    """
    draw = (F.xxhash64("doc_id", "size", F.lit(seed)) / F.lit(2.0**64)) + F.lit(0.5)
    docs = docs.select("doc_id", "source", F.col("size").cast("long").alias("size")).withColumn("draw", draw)
    sums = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    goals = targets(sums.withColumn("weight", weight_by_order() if weight is None else weight), max_epochs)
    goals = stored(goals, "mix-targets").withColumnRenamed("source", "s")
    part = F.floor(F.col("draw") * F.ceil(F.col("n") / ROWS_PER_RANGE))
    docs = docs.join(goals, F.col("source").eqNullSafe(F.col("s"))).withColumn("part", part).drop("s")

    earlier = Window.partitionBy("s").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.groupBy(F.col("source").alias("s"), F.col("part").alias("p")).agg(F.sum("size").alias("sum"))
    starts = starts.select("s", "p", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    docs = docs.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))

    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(epochs + 1e-9)
    rest = (epochs - whole) * F.col("source_size")
    more = (F.col("size") > 0) & (F.col("start") + F.col("before") + F.col("size") / 2 <= rest)
    copies = (whole + more.cast("int")).cast("long")
    return docs.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and the number of words of every document, stored."""
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    return stored(sized, "sizes")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from every document."""
    mixed = mix(word_counts(table(spark, folder, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
