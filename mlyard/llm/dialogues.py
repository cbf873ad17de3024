"""What conversations share from their first turn on, as a prefix trie.

Each distinct sequence of first turns is a node; the conversations that begin
with it are its members. The trie tells how much of a corpus of chats is common
openings, and how many words a cache of shared prefixes saves.

Sorted by their turns, conversations stand in the order in which a walk through
the trie meets them, so any stretch of that order is a trie of its own. Each
shard encodes its stretch as balanced parentheses, one pair for each node. The
running surplus of opening ones, with its minimum for blocks and for ever larger
groups of blocks, leads from an opening parenthesis to the closing one. Between
them lies the subtree: counting leaf pairs and differences of running sums give
its figures. Only the spine that two shards have in common, the first turns of the
conversations at their border, is incomplete in each of them and added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mlyard.llm.common import stored

#: Turns of one shard, each conversation counted as one more.
SHARD_TURNS = 1 << 17
#: Parentheses of a block whose least surplus is kept.
BLOCK = 64
#: Ids of conversations in one row while a node's list is put together.
LISTED = 1000
KEY = 16
NO_END = hashlib.sha256(b"").hexdigest()

PART = (
    "key binary, depth long, conv_id long, parent_key binary, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, shard int, place int, ids string"
)
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def common_turns(one: bytes, two: bytes) -> int:
    """How many turns two paths have in common at their start."""
    n = min(len(one), len(two))
    a, b = (np.frombuffer(x, np.uint8, n) for x in (one, two))
    differ = np.flatnonzero(a != b)
    return int(differ[0] if len(differ) else n) // KEY


def closing(bits: np.ndarray) -> np.ndarray:
    """The position of the closing parenthesis for each opening one, in order."""
    surplus = np.cumsum(2 * bits.astype(np.int64) - 1)
    top = len(bits) + 1
    blocks = 1 << max(0, (-(-len(bits) // BLOCK) - 1).bit_length())
    padded = np.full(blocks * BLOCK, top)
    padded[: len(bits)] = surplus
    least = [padded.reshape(blocks, BLOCK).min(axis=1)]
    while len(least[-1]) > 1:
        least.append(least[-1].reshape(-1, 2).min(axis=1))

    start = np.flatnonzero(bits)
    level, found = surplus[start], np.full(len(start), -1)

    def scan(who: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Look for the first lower surplus from ``at`` to the end of its block; returns those without one."""
        while len(who):
            hit = padded[at] < level[who]
            found[who[hit]] = at[hit]
            who, at = who[~hit], at[~hit] + 1
            inside = at % BLOCK != 0
            if not inside.all():
                left.append(who[~inside])
                who, at = who[inside], at[inside]
        return np.concatenate(left) if left else who

    left: list[np.ndarray] = []
    fresh = start + 1
    edge = fresh % BLOCK == 0
    left.append(np.flatnonzero(edge))
    who = scan(np.flatnonzero(~edge), fresh[~edge])
    # Up from the block until a group to the right holds a lower surplus, then down to its first such block.
    group, height, target = start[who] // BLOCK, np.zeros(len(who), np.int64), np.full(len(who), -1)
    for h in range(len(least) - 1):
        open_ = target < 0
        right = open_ & (group % 2 == 0)
        right[right] = least[h][group[right] + 1] < level[who[right]]
        target[right], height[right] = group[right] + 1, h
        group = group // 2
    for h in range(len(least) - 1, 0, -1):
        down = height == h
        child = target[down] * 2
        target[down] = child + (least[h - 1][child] >= level[who[down]])
        height[down] = h - 1
    left = []
    scan(who, target * BLOCK)
    return found


def range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low:high]`` for each pair of bounds; none may be empty."""
    rows = [values]
    while 2 << (len(rows) - 1) <= len(values):
        step = 1 << (len(rows) - 1)
        rows.append(np.minimum(rows[-1][:-step], rows[-1][step:]))
    size = np.frexp(high - low)[1] - 1
    out = np.empty(len(low), values.dtype)
    for s in np.unique(size):
        at = size == s
        out[at] = np.minimum(rows[s][low[at]], rows[s][high[at] - (1 << s)])
    return out


def encode(rows: pa.Table) -> pa.Table:
    """The nodes of one shard's trie.

    A row with ``side`` -1 or 1 is the conversation just before or after the
    shard. Nodes that it shares have a ``key`` and hold this shard's part of
    their figures: each child, leaf and node is counted in one shard only.
    """
    rows = rows.sort_by([("side", "ascending"), ("path", "ascending"), ("conv_id", "ascending")])
    side = rows["side"].to_numpy()
    own = rows.filter(pa.array(side == 0))
    paths, ids = own["path"].to_pylist(), own["conv_id"].to_numpy()
    shard = rows["shard"][0].as_py()
    before = rows["path"][0].as_py() if side[0] < 0 else None
    after = rows["path"][-1].as_py() if side[-1] > 0 else None

    length = np.array([len(p) // KEY for p in paths])
    common = np.array([-1, *map(common_turns, paths, paths[1:])])
    opened = length - common  # the root counts as a turn of its own, opened by the first conversation
    closed = np.append(length[:-1] - common[1:], length[-1] + 1)
    bits = np.repeat(np.tile([1, 0], len(paths)), np.stack([opened, closed], 1).ravel()).astype(bool)

    # One entry for each node, in the order of the opening parentheses.
    last = np.cumsum(opened) - 1  # the node where each conversation ends
    opener = np.repeat(np.arange(len(paths)), opened)
    depth = np.arange(len(opener)) - np.repeat(last - length, opened)
    offset = np.cumsum(length) - length
    tokens = np.append(own["tokens"].combine_chunks().flatten().to_numpy(), 0).astype(np.int64)
    words = np.where(depth > 0, tokens[offset[opener] + depth - 1], 0)
    start = np.flatnonzero(bits)
    node = np.arange(len(start))
    end = node + (closing(bits) - start + 1) // 2  # one behind the last node of the subtree
    by_depth = np.argsort(depth, kind="stable")
    parent = by_depth[np.searchsorted(depth[by_depth] * len(node) + by_depth, (depth - 1) * len(node) + node) - 1]
    parent[0] = -1

    met = np.zeros(len(node), bool)  # also in an earlier shard
    goes_on = np.zeros(len(node), bool)  # also in a later one
    keys: list[bytes | None] = [None] * len(node)

    def share(path: bytes, chain: list[int], mark: np.ndarray) -> None:
        digest = hashlib.md5()
        for d, v in enumerate(chain):
            digest.update(path[(d - 1) * KEY : d * KEY] if d else b"")
            keys[v], mark[v] = digest.digest(), True

    if before is not None:
        share(paths[0], list(range(common_turns(before, paths[0]) + 1)), met)
    if after is not None:
        chain = [int(last[-1])]
        while parent[chain[-1]] >= 0:
            chain.append(int(parent[chain[-1]]))
        share(paths[-1], chain[::-1][: common_turns(paths[-1], after) + 1], goes_on)

    running = lambda x: np.concatenate([[0], np.cumsum(x)])
    ends = running(np.bincount(last, minlength=len(node)))
    members = ends[end] - ends[node]
    leaves = running(~bits[start + 1] & ~goes_on)
    saved = running((members - ~met) * words)
    smallest = range_minimum(ids, ends[node], ends[end])
    children = np.bincount(parent[1:][~met[1:]], minlength=len(node))

    digest, lists = [NO_END] * len(node), []
    for v in np.unique(last).tolist():
        here = ids[ends[v] : ends[v + 1]].tolist()
        if keys[v] is None:
            digest[v] = hashlib.sha256(",".join(map(str, here)).encode()).hexdigest()
        else:
            lists += [(keys[v], i, ",".join(map(str, here[i : i + LISTED]))) for i in range(0, len(here), LISTED)]
    whole = np.array([k is None for k in keys])
    above = [keys[p] if p >= 0 else None for p in parent.tolist()]
    table = pa.table(
        {
            "key": pa.array(keys, pa.binary()),
            "depth": depth,
            "conv_id": smallest,
            "parent_key": pa.array(above, pa.binary()),
            "parent_conv_id": pa.array(smallest[parent], mask=(parent < 0) | ~whole[parent]),
            "n_convs": members,
            "n_children": children,
            "n_leaves": leaves[end] - leaves[node],
            "saved_tokens": saved[end] - saved[node],
            "ends_sha256": pa.array(digest, pa.string(), mask=~whole),
            "shard": pa.array(np.full(len(node), shard, np.int32)),
            "place": pa.nulls(len(node), pa.int32()),
            "ids": pa.nulls(len(node), pa.string()),
        }
    )
    named = {"key": [x[0] for x in lists], "place": [x[1] for x in lists], "ids": [x[2] for x in lists], "shard": [shard] * len(lists)}
    more = [pa.array(named[f.name], f.type) if f.name in named else pa.nulls(len(lists), f.type) for f in table.schema]
    return pa.concat_tables([table, pa.table(more, schema=table.schema)])


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key from its lists of ids, which follow one another in order."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for k, text in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if k != key:
                done += [(key, digest.hexdigest())] if key is not None else []
                key, digest = k, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["key", "digest"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "digest"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations.

    ``conversations`` has a row for each conversation: conv_id (long) and turns,
    an array of (role, text); other columns are ignored. A null role or text
    counts as empty, null turns as none. Equal turns are told by a 128-bit hash. The columns are

    * conv_id, depth: the smallest member and the number of turns, which name the node
    * parent_conv_id: the parent's smallest member, null at the root
    * n_convs, n_children, n_leaves: members, children, and childless nodes in the subtree, itself included
    * saved_tokens: words that need no second processing if each node of the subtree is processed once
    * ends_sha256: digest of the ids of the members that end here, ascending and joined by commas

    Equal conversations may be any share of the table: they are spread over
    shards like others. No conversation, no row.
    """
    part = lambda t, name: F.coalesce(t[name], F.lit(""))
    key = lambda t: F.md5(F.concat(F.length(part(t, "role")).cast("string"), F.lit(":"), part(t, "role"), part(t, "text")))
    path = F.unhex(F.array_join(F.transform("turns", key), ""))
    words = F.transform("turns", lambda t: F.regexp_count(part(t, "text"), F.lit(r"[^\x20\x09-\x0D]+")))
    empty = F.array().cast("array<int>")
    rows = stored(conversations.select("conv_id", F.coalesce(path, F.lit(b"")).alias("path"), F.coalesce(words, empty).alias("tokens")), "paths")
    total = rows.agg(F.sum(F.size("tokens") + 1)).first()[0] or 0
    dealt = rows.repartitionByRange(total // SHARD_TURNS + 1, "path", "conv_id")
    dealt = stored(dealt.select(F.spark_partition_id().alias("shard"), F.lit(0).alias("side"), "path", "conv_id", "tokens"), "shards")

    borders = dealt.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("shard")  # one row for each shard
    beside = borders.select("shard", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    one = lambda side, name: F.struct(F.lit(side).alias("side"), F.col(name).alias("path"))
    sides = beside.select("shard", F.inline(F.array(one(-1, "before"), one(1, "after"))))
    context = sides.where("path IS NOT NULL").select("*", F.lit(0).cast("long").alias("conv_id"), empty.alias("tokens"))
    parts = stored(dealt.unionByName(context).groupBy("shard").applyInArrow(encode, PART), "nodes")

    pieces = parts.where("key IS NOT NULL")
    listed = pieces.where("ids IS NOT NULL").select("key", "shard", "place", "ids")
    digest = listed.repartition("key").sortWithinPartitions("key", "shard", "place").mapInArrow(digests, "key binary, digest string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    least = [F.min(c).alias(c) for c in ("depth", "conv_id", "parent_key")]
    spine = stored(pieces.where("ids IS NULL").groupBy("key").agg(*least, *sums).join(digest, "key", "left"), "spine")
    spine = spine.withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_END)))
    parents = spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    whole = parts.where("key IS NULL")
    below = whole.where("parent_key IS NOT NULL").drop("parent_conv_id").join(parents, "parent_key")
    shared = spine.join(parents, "parent_key", "left")
    return whole.where("parent_key IS NULL").select(*NODE).unionByName(below.select(*NODE)).unionByName(shared.select(*NODE))
