"""Documents with nearly equal sets of five-word shingles.

The join finds every pair of sets with a Jaccard similarity of 0.8 or more,
without comparing all pairs:

* The shingles of a set are hashed into groups, and the counts of the groups
  are a point. Two sets share at most the sum of the coordinate minima of
  their points, so distant points need no comparison. The parities of many finer
  groups tighten the bound for the pairs that are left.
* Sets are routed by their lowest shingle hashes and by size, so that alike
  sets meet. Where they meet, each one is first held against a few leaders, which
  joins large groups of copies at once. What is not yet joined is searched with
  an R-tree over the points.
* Pairs that survive the bound are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.llm.common import ascii_lower, connected, shingles, stored, table, words

SHINGLE = 5
#: Percent of the union that two sets must share.
PERCENT = 80
#: Groups that shingles are hashed into, the coordinates of a point.
GROUPS = 64
#: Finer groups of which only the parity of the count is kept. Where parities differ, so do the sets.
BITS = 2_048
#: Lowest shingle hashes that route a set. Sets that share 80 % of their shingles have none of
#: these in common with a probability below 0.2 ** 16, or 1 in 10 ** 11, as rare as a hash collision,
#: and only one with a probability below 1 in 10 ** 9. Equal sets of one shingle get two routes as well.
ROUTES = 16
#: Steps of a quarter in the size of sets that are routed together.
CLASS = 4
#: Where sets meet, each is held against this many random leaders, in so many turns.
LEADERS, TURNS = 4, 2
#: Points in a leaf of the R-tree, and points searched as one tree.
LEAF, TREE = 16, 1_024
#: Keys of texts up to this number (8 bytes each) are broadcast to pick the texts to verify.
BROADCAST_ROWS = 4_000_000


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Add ``key``, which stands for the text, and ``hashes``, its shingles with repeats."""
    tokens = words(ascii_lower(F.col("text")))
    return docs.withColumns({"key": F.xxhash64("text"), "hashes": shingles(tokens, SHINGLE)}).drop("text")


def points(docs: DataFrame) -> DataFrame:
    """doc_id, key, set size ``n``, lowest hashes, group counts and parities of every document."""

    def describe(hashes: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        s = np.unique(hashes)
        counts = np.bincount((s >> 40) & (GROUPS - 1), minlength=GROUPS).astype(np.int32)
        return len(s), s[:ROUTES].copy(), counts, np.packbits(np.bincount((s >> 20) & (BITS - 1), minlength=BITS) & 1).view(np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            # One set at a time: a batch of long texts has more shingles than a task should hold twice.
            found = [describe(h) for h in rows.pop("hashes")]
            yield rows.assign(**{c: [f[i] for f in found] for i, c in enumerate(("n", "lowest", "point", "parity"))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return shingle_sets(docs.select("doc_id", "text")).mapInPandas(count, f"doc_id {kind}, key long, n long, lowest array<long>, point array<int>, parity array<long>")


def _shared(a: Column, b: Column) -> Column:
    """The most shingles that two sets can share: the summed minima of their group counts."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)


def _differing(a: Column, b: Column) -> Column:
    """The fewest shingles that only one of two sets can have: the groups of unlike parity."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)


def _enough(shared: Column, n: Column, m: Column) -> Column:
    return 100 * shared >= PERCENT * (n + m - shared)


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of text keys whose sets are alike, by bound and then in full."""
    one, two = (sets.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("point").alias(f"p_{x}"), F.col("parity").alias(f"q_{x}")) for x in "ab")
    n, m = F.col("n_a"), F.col("n_b")
    most = (F.least(n, m), _shared(F.col("p_a"), F.col("p_b")), (n + m - _differing(F.col("q_a"), F.col("q_b"))) / 2)
    near = pairs.join(one, "a").join(two, "b").where(reduce(lambda x, y: x & y, [_enough(k, n, m) for k in most]))
    near = stored(near.select("a", "b"), "near-sets")
    wanted = near.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.select("text").withColumn("key", F.xxhash64("text")).join(wanted, "key", "left_semi")
    full = shingle_sets(texts.select("text")).groupBy("key").agg(F.first("hashes").alias("h")).withColumn("h", F.array_distinct("h"))
    full = stored(full, "full-sets")
    left, right = (full.select(F.col("key").alias(x), F.col("h").alias(f"h_{x}")) for x in "ab")
    both = near.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("h_a", "h_b"))
    return both.where(_enough(shared, F.size("h_a"), F.size("h_b"))).select("a", "b")


def summed_minima(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The bound for each column of ``a`` with each of ``b``; the rows are groups."""
    if b.shape[1] <= 4 * LEAF:
        return np.minimum(a[:, :, None], b[:, None]).sum(0)
    total = np.zeros((a.shape[1], b.shape[1]), np.int32)
    for x, y in zip(a, b, strict=True):  # in long rows, without a large array in between
        total += np.minimum(x[:, None], y)
    return total


class PointTree:
    """An R-tree over count vectors, packed bottom-up into full leaves.

    A box keeps the largest count of each group and the sizes of its sets. For a
    set of size n, a box can hold a partner only if the summed minima of the set's
    counts and the box's largest counts reach what the smallest set there needs.
    """

    def __init__(self, sizes: np.ndarray, counts: np.ndarray):
        order = np.lexsort((counts[:, 0], counts[:, : GROUPS // 2].sum(1), sizes))
        self.order, self.sizes, self.counts = order, sizes[order], np.ascontiguousarray(counts[order].T)
        edges = np.arange(0, len(order), LEAF)
        self.tops = np.maximum.reduceat(self.counts, edges, axis=1).T
        self.least, self.most = self.sizes[edges], self.sizes[np.minimum(edges + LEAF, len(order)) - 1]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all pairs of points that the bound lets through, each pair once."""
        found = []
        for leaf, (top, low, high) in enumerate(zip(self.tops, self.least, self.most, strict=True)):
            a = leaf * LEAF
            b = min(a + LEAF, len(self.order))
            rest = np.arange(a, np.searchsorted(self.sizes, high * 100 / PERCENT, "right"))
            if len(rest) > LEAF:
                bound = np.minimum(self.counts[:, rest], top[:, None]).sum(0)
                rest = rest[100 * bound >= PERCENT * (self.sizes[rest] + low - bound)]
            bound = summed_minima(self.counts[:, a:b], self.counts[:, rest])
            near = 100 * bound >= PERCENT * (self.sizes[a:b, None] + self.sizes[rest] - bound)
            one, two = np.nonzero(near & (rest > np.arange(a, b)[:, None]))
            found.append((one + a, rest[two]))
        one, two = (np.concatenate(x) for x in zip(*found, strict=True))
        return self.order[one], self.order[two]


def unlike_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of bits that differ in each row; signed numbers would be counted by their absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64)).sum(1, dtype=np.int64)


def split_routes(meeting: DataFrame) -> DataFrame:
    """Routes of about ``TREE`` sets at most, on which all alike sets of different parts still meet.

    ``meeting`` has route, key and part. A route with more sets is one that
    very common shingles lead to. Alike sets have two routes at least in
    common, so every set can leave the last of its routes, in one order for all
    sets: partners still meet on the first that they share. Large routes come
    last, by size. A set that left one has a row without a route; ``kept_routes``
    lets the others leave theirs. Sets that stay on large routes are dealt into
    blocks, and each pair of blocks becomes a route. The largest part of a route
    has its own blocks, which need not meet each other.
    """
    sizes = meeting.groupBy("route", "part").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("route").agg(F.sum("n").alias("n"), F.max_by("part", F.struct("n", "part")).alias("main"))
    large = stored(sizes.where(F.col("n") > TREE).select("route", "main", "n"), "large-routes")
    small = meeting.join(large, "route", "left_anti")
    held = stored(meeting.join(large, "route").withColumn("own", F.col("part") == F.col("main")).drop("main"), "on-large-routes")
    last = held.groupBy("key").agg(F.first("part").alias("part"), F.max(F.struct("n", "route")).alias("last")).select("key", "part", "last.route")
    last = stored(last, "last-routes")
    held = held.join(last, ["key", "route"], "left_anti")
    blocks = held.groupBy("route").agg(*[F.ceil(2 * F.count_if(x) / TREE).cast("int").alias(c) for c, x in (("mains", F.col("own")), ("others", ~F.col("own")))])
    dealt = held.join(stored(blocks.where("others > 0"), "blocks"), "route")
    at = F.pmod(F.xxhash64("key", "route"), F.when(F.col("own"), F.col("mains")).otherwise(F.col("others"))).cast("int")

    def numbers(n: Column) -> Column:
        return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def pair(kind: str, i: Column, j: Column) -> Column:
        return F.xxhash64("route", F.lit(kind), i, j)

    with_main = F.when(F.col("own"), F.transform(numbers(F.col("others")), lambda j: pair("main", F.col("at"), j)))
    with_main = with_main.otherwise(F.transform(numbers(F.col("mains")), lambda i: pair("main", i, F.col("at"))))
    with_other = F.transform(numbers(F.col("others")), lambda j: pair("other", F.least(j, "at"), F.greatest(j, "at")))
    meets = F.when(F.col("own"), with_main).otherwise(F.concat(with_main, with_other))
    dealt = dealt.withColumn("at", at).select(F.explode(meets).alias("route"), "key", "part")
    return small.unionByName(dealt).unionByName(last.withColumn("route", F.lit(None).cast("long")))


def kept_routes(split: DataFrame) -> DataFrame:
    """key, part and ``routes`` of the sets that ``split_routes`` gives, each without its last route."""
    # Collected with repeats left out, because a set may meet the same block twice.
    found = split.groupBy("key").agg(F.first("part").alias("part"), F.collect_set("route").alias("routes"), F.bool_or(F.col("route").isNull()).alias("left"))
    fewer = F.filter("routes", lambda r: r < F.array_max("routes"))
    return found.select("key", "part", F.when(F.col("left"), F.col("routes")).otherwise(fewer).alias("routes")).where(F.size("routes") > 0)


def search(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) with different ``part`` that meet on a route and pass the bound.

    Each task reads its routes in order and builds one tree for each, by size.
    Routes come from ``split_routes``, so a tree stays small. Two sets may meet on many routes. ``before``
    lists the lower routes of a set, and a pair with one in common is left to that one.
    """

    names = ("route", "key", "part", "n", "before")

    def tree(key: np.ndarray, part: np.ndarray, n: np.ndarray, before: np.ndarray, counts: np.ndarray, parity: np.ndarray) -> np.ndarray:
        one, two = PointTree(n, counts).pairs()
        new = part[one] != part[two]
        one, two = one[new], two[new]
        most = (n[one] + n[two] - unlike_bits(parity[one], parity[two])) / 2
        near = 100 * most >= PERCENT * (n[one] + n[two] - most)
        one, two = one[near], two[near]
        lower = {i: set(before[i].tolist()) for i in {*one.tolist(), *two.tolist()}}
        first = np.array([lower[i].isdisjoint(lower[j]) for i, j in zip(one.tolist(), two.tolist(), strict=True)], bool)
        return np.sort(np.stack([key[one][first], key[two][first]]), axis=0)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the route that may go on in the next batch
        for rows in batches:
            got = [*(rows[c].to_numpy() for c in names), np.stack(rows["point"]), np.stack(rows["parity"])] if len(rows) else rest
            if got is None:
                continue
            route, *data = got if rest is None or not len(rows) else map(np.concatenate, zip(rest, got, strict=True))
            edges = [0, *(np.flatnonzero(np.diff(route)) + 1).tolist()]
            out = [tree(*(x[a:b] for x in data)) for a, b in zip(edges, edges[1:], strict=False) if b - a > 1]
            rest = [x[edges[-1] :] for x in (route, *data)]
            if out:
                yield pd.DataFrame(np.concatenate(out, axis=1).T, columns=["a", "b"])
        if rest is not None and len(rest[0]) > 1:
            yield pd.DataFrame(tree(*rest[1:]).T, columns=["a", "b"])

    ordered = rows.repartition("route").sortWithinPartitions("route", "n", "key")
    return ordered.mapInPandas(find, "a long, b long")


def _placed(meeting: DataFrame, parts: DataFrame | None) -> DataFrame:
    """Routes and sets with the part of the graph that each set belongs to so far."""
    if parts is None:
        return meeting.withColumn("part", F.col("key"))
    return meeting.join(parts, "key", "left").select("route", "key", F.coalesce("component", "key").alias("part"))


def similar(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    ``component_id`` is the smallest doc_id that is reachable over links; a link
    joins two documents whose sets of distinct five-word shingles share 80 % of
    their union. With fewer than five words, the whole sequence is one shingle.
    Documents without words have no shingles and are linked with nothing, not
    even with each other. Repeated rows each get their row; rows without a
    doc_id count as members but never name a component.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(points(docs), "points")
    sets = rows.where("n > 0").groupBy("key").agg(*[F.first(c).alias(c) for c in ("n", "lowest", "point", "parity")])
    sets = stored(sets, "sets")

    # Alike sets differ in size by one step of a quarter at most. A size class takes CLASS steps and
    # the last step of the class below, so few sets are in two. Single shingles are, so that they have two routes.
    step = F.log("n") / F.log(F.lit(100 / PERCENT))
    own, above = (F.floor(x / CLASS).cast("int") for x in (step, step + 1.000001))
    above = F.when(F.col("n") == 1, -1).otherwise(above)
    routes = sets.select("key", "n", F.explode("lowest").alias("hash"), F.array_distinct(F.array(own, above)).alias("classes"))
    routes = routes.select("key", "n", F.explode(F.transform("classes", lambda c: F.xxhash64("hash", c))).alias("route"))
    shared = routes.groupBy("route").agg(F.min("key").alias("p"), F.max("key").alias("q")).where("p != q").select("route")
    meeting = stored(routes.join(shared, "route").select("route", "key"), "routes")

    parts, links = None, None
    for turn in range(TURNS):
        placed = _placed(meeting, parts)
        one = F.struct("key", "part")
        leaders = F.array(*[F.min_by(one, F.xxhash64("key", F.lit(turn * LEADERS + i))) for i in range(LEADERS)])
        leaders = placed.groupBy("route").agg(leaders.alias("leaders")).select("route", F.explode("leaders").alias("leader"))
        star = placed.join(leaders, "route").where("part != leader.part")
        star = star.select(F.least("key", "leader.key").alias("a"), F.greatest("key", "leader.key").alias("b")).distinct()
        found = verified(stored(star, "star"), sets, docs)
        links = stored(found if links is None else links.unionByName(found), "links")
        parts = stored(connected(links), "parts").withColumnRenamed("node", "key")
    placed = _placed(meeting, parts)
    mixed = placed.groupBy("route").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p != q").select("route")
    open_ = kept_routes(split_routes(stored(placed.join(mixed, "route"), "mixed-routes")))
    open_ = open_.join(sets.select("key", "n", "point", "parity"), "key").withColumn("route", F.explode("routes"))
    open_ = open_.withColumn("before", F.filter("routes", lambda r: r < F.col("route"))).drop("routes")
    more = verified(stored(search(open_), "candidates"), sets, docs)

    parts = connected(links.unionByName(more)).withColumnRenamed("node", "key")
    named = rows.select("doc_id", "key", "n").join(parts, "key", "left")
    named = stored(named.select("doc_id", "n", F.coalesce("component", "key").alias("component")), "members")
    first = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("first"))
    joined = named.join(first, "component", "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal documents that every document belongs to."""
    return similar(table(spark, folder, "documents"))
