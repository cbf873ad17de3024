"""Groups of nearly equal documents against a comparison of all pairs."""

import random
import re

import numpy as np

from mlyard.llm import common, similar
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def shingle_set(text):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(texts):
    """Set size and smallest linked id for each id, from all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    first = {i: i for i in sets}

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    ids = sorted(sets)
    for at, i in enumerate(ids):
        for j in ids[at + 1 :]:
            a, b = sets[i], sets[j]
            if a and b and 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= 80 * (len(a) + len(b) - both):
                    x, y = root(i), root(j)
                    first[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in ids}


def check(spark, texts):
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar(df).collect()}
    assert got == brute_force(texts)


def test_groups_of_the_tables(spark):
    docs = common.table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text").collect()
    check(spark, {r["doc_id"]: r["text"] for r in docs})


def edited_copies(n):
    """Edited copies of one text, whose pairs lie on both sides of the limit."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    texts = {}
    for i in range(n):
        w = list(base)
        for _ in range(rng.randrange(1, 4)):
            w[rng.randrange(len(w))] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(w)
    return texts


def test_borderline_copies_and_odd_rows(spark):
    texts = edited_copies(150)
    odd = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "A b c d E", "Été a", "été a"]
    texts |= {1000 + i: t for i, t in enumerate(odd)}
    check(spark, texts)


def test_routes_of_many_sets_lose_no_pair(spark, monkeypatch):
    """With tiny trees and one leader, most pairs are found between the blocks of large routes."""
    for name, value in (("TREE", 12), ("LEADERS", 1), ("TURNS", 1)):
        monkeypatch.setattr(similar, name, value)
    short = ["".join(c.upper() if i >> k & 1 else c for k, c in enumerate("lorem")) for i in range(30)]
    check(spark, edited_copies(120) | {1000 + i: t for i, t in enumerate(short)})


def test_empty_table(spark):
    assert similar.similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 9, (12, similar.GROUPS))
    counts = np.repeat(centres, 25, axis=0) + rng.integers(0, 2, (300, similar.GROUPS))
    sizes = counts.sum(1)
    one, two = similar.PointTree(sizes, counts.astype(np.int32)).pairs()
    got = {tuple(sorted(p)) for p in zip(one.tolist(), two.tolist(), strict=True)}
    shared = np.minimum(counts[:, None], counts).sum(2)
    near = 100 * shared >= 80 * (sizes[:, None] + sizes - shared)
    assert got == {(i, j) for i, j in np.argwhere(near).tolist() if i < j} and len(got) == len(one)


def test_unlike_bits_of_negative_numbers():
    a, b = np.array([[-1, 0], [-2, 5]]), np.array([[0, 0], [-1, 5]])
    assert similar.unlike_bits(a, b).tolist() == [64, 1]


def test_sets_with_one_route_in_common_are_not_searched(spark, monkeypatch):
    """Alike sets share two routes, so each set leaves its last one; small and large routes follow one order."""
    monkeypatch.setattr(similar, "TREE", 3)
    routes = {1: "ab", 2: "ab", 3: "cd", 4: "ce", 5: "fghi", 6: "fghi", 7: "jklmn"}
    rows = [(route, ord(key), ord(key)) for route, keys in routes.items() for key in keys]
    split = similar.split_routes(spark.createDataFrame(rows, "route long, key long, part long"))
    kept = {chr(r["key"]): set(r["routes"]) for r in similar.kept_routes(split).collect()}
    meet = {x + y for x in kept for y in kept if x < y and kept[x] & kept[y]}
    assert meet == {"ab", "fg", "fh", "fi", "gh", "gi", "hi"}
