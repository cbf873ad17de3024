"""Nearest vectors against a comparison with all vectors."""

import numpy as np
import pytest

from mlyard.llm import common, neighbours
from tests.conftest import data_dir

SCHEMA = "id long, vector array<float>, more string"


def all_compared(ids, vectors, asked, k):
    norm = np.sqrt((vectors**2).sum(1))
    out = {}
    for q in asked:
        a = vectors[ids == q][0]
        score = np.where(ids == q, -np.inf, (vectors * a).sum(1) / (norm * np.sqrt((a * a).sum())))
        best = np.lexsort((ids, -score))[: min(k, len(ids) - 1)]
        out[int(q)] = [(int(ids[b]), score[b]) for b in best]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def same(got, want):
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in want.items()}
    for q, found in got.items():
        assert [s for _, s in found] == pytest.approx([s for _, s in want[q]], rel=1e-13)


def test_exact_search_over_several_shards_and_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 64 * 300)
    monkeypatch.setattr(neighbours, "LEAF", 20)
    rows = common.table(spark, data_dir("sf0.1"), "embeddings").selectExpr("vec_id AS id", "embedding AS vector")
    every = rows.collect()
    ids, vectors = np.array([r["id"] for r in every]), np.array([r["vector"] for r in every])
    asked = rows.where("id % 5 = 0")
    same(by_query(neighbours.nearest(rows, asked).collect()), all_compared(ids, vectors, ids[ids % 5 == 0], 5))


def test_relaxed_search_keeps_most_neighbours_of_grouped_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    vectors = np.repeat(centres, 50, axis=0) + 0.2 * rng.normal(size=(3000, 16))
    ids = np.arange(3000)
    monkeypatch.setattr(neighbours, "LEAF", 16)
    tree = neighbours.Tree(ids, vectors, 5)
    exact, _ = tree.search(ids[::50], vectors[::50], 1.0)
    relaxed, _ = tree.search(ids[::50], vectors[::50], 1.5)
    assert np.mean([len({*a} & {*b}) / 5 for a, b in zip(exact.tolist(), relaxed.tolist(), strict=True)]) >= 0.9


def test_odd_vectors(spark):
    rows = [(i, [1.0, 2.0], None) for i in range(1, 12)]  # equal vectors: the smaller id comes first
    rows += [(20, [2.0, 4.0], "x"), (21, [-1.0, 0.0], "x"), (22, [-0.0, 1e-30], "x")]
    rows += [(30, None, "x"), (31, [0.0, 0.0], "x"), (32, [1.0, None], "x"), (33, [float("nan"), 1.0], "x"), (34, [float("inf"), 1.0], "x"), (35, [], "x")]
    rows += [(40, [1.0, 1.0, 1.0], "x"), (41, [1.0, 0.0, 0.0], "x")]  # three numbers are never compared with two
    df = spark.createDataFrame(rows, SCHEMA)
    got = by_query(neighbours.nearest(df, df).collect())
    assert sorted(got) == [*range(1, 12), 20, 21, 22, 40, 41]
    assert [i for i, _ in got[3]] == [1, 2, 4, 5, 6] and [i for i, _ in got[20]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in got[40]] == [41] and got[41][0][1] == pytest.approx(3**-0.5)
    assert neighbours.nearest(df.limit(0), df).collect() == [] == neighbours.nearest(df, df.limit(0)).collect()
