"""Text expressions, stored intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.session import fresh_path, table_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran, and
    a table used several times is computed once. The files stay, because the
    returned table is read later.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column, gap: str = GAP) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def shingles(tokens: Column, length: int) -> Column:
    """A 64-bit hash for each run of ``length`` words, in order, repeats included.

    Fewer words make one shingle of the whole sequence; no words make none.
    """

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - length, F.lit(0)))
        found = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(length)]))
        return F.when(F.size(w) > 0, found).otherwise(F.array().cast("array<bigint>"))

    return let(tokens, hashed)


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, as (node, component).

    ``edges`` has the columns a and b. Every node has a random priority, its
    hash. Each round hooks a node to its neighbour of lowest priority, if that
    is below its own, and contracts the graph. A star takes two rounds, and
    random priorities keep chains short, so long paths take few. Only aggregates and key joins run, so a node with very many
    neighbours is never gathered in one task. The component is named by one
    of its nodes; nodes without an edge to another node are not returned.
    """
    kind = edges.schema["a"].dataType
    spark = edges.sparkSession

    def rank(node: str) -> Column:
        return F.struct(F.xxhash64(node).alias("p"), F.col(node).alias("n"))

    def tidy(df: DataFrame) -> DataFrame:
        ordered = df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return ordered.where(F.col("a") != F.col("b")).distinct()

    left = stored(tidy(edges), "edges")
    hooks: list[DataFrame] = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("m"))
        hook = stored(best.select(F.col("a").alias("node"), F.least(F.col("m"), rank("a"))["n"].alias("to")), "hooks")
        hooks.append(hook)
        moved = left.join(hook, left.a == hook.node).select(F.col("to").alias("a"), "b")
        moved = moved.join(hook, moved.b == hook.node).select("a", F.col("to").alias("b"))
        left = stored(tidy(moved), "edges")
    if not hooks:
        return spark.createDataFrame([], f"node {kind.simpleString()}, component {kind.simpleString()}")
    found = hooks[-1].select("node", F.col("to").alias("component"))
    for hook in reversed(hooks[:-1]):
        later = found.withColumnRenamed("node", "to")
        found = hook.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
