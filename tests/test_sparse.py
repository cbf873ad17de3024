"""Sparse-array validation and normalisation, and k-means distances, on rows built here."""

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from mlyard.functions import sparse
from mlyard.operators import shots as shot_ops
from mlyard.operators.quarantine import checked
from mlyard.plans.shots import in_few_parts


def test_well_formed_cases(spark):
    rows = [
        ([], [], True),
        ([1, 3], [1.0, 2.0], True),
        ([0, 2], [1.0, 2.0], False),
        ([3, 2], [1.0, 2.0], False),
        ([2, 2], [1.0, 2.0], False),
        ([1, 5], [1.0], False),
        ([1, 6], [1.0, 1.0], False),
        ([1, None], [1.0, 1.0], False),
        (None, None, False),
    ]
    df = spark.createDataFrame([(i, v) for i, v, _ in rows], "idx array<int>, val array<double>")
    got = [r[0] for r in df.select(sparse.well_formed("idx", "val", 5)).collect()]
    assert got == [ok for _, _, ok in rows]


def test_normalisations(spark):
    df = spark.createDataFrame([([3.0, 0.0, -4.0],), ([0.0, 0.0],), ([],)], "values array<double>")
    l2 = [r[0] for r in df.select(sparse.l2_normalize("values")).collect()]
    mx = [r[0] for r in df.select(sparse.max_normalize("values")).collect()]
    assert l2[0] == pytest.approx([0.6, 0.0, -0.8]) and l2[1] == [0.0, 0.0] and l2[2] == []
    assert mx[0] == pytest.approx([0.75, 0.0, -1.0]) and mx[1] == [0.0, 0.0]


def test_distinct_valid_quarantines_and_dedupes(spark):
    rows = [(1, [1, 2], [3.0, 4.0]), (1, [1, 2], [3.0, 4.0]), (2, [2, 1], [1.0, 1.0]), (3, [], [])]
    df = spark.createDataFrame(rows, "shot_id long, idx array<int>, val array<double>")
    out = {r["shot_id"]: (r["indices"], r["values"]) for r in shot_ops.distinct_valid(df, 5).collect()}
    assert out == {1: ([0, 1], [3.0, 4.0]), 3: ([], [])}
    assert checked(df, shot_ops.shot_problems(5)).quarantine.count() == 1


def test_vector_builder_round_trip(spark):
    df = spark.createDataFrame([([0, 3], [1.5, -2.0])], "indices array<int>, values array<double>")
    v = shot_ops.with_vector(df, 5).first()["features"]
    assert v == SparseVector(5, [0, 3], [1.5, -2.0])


def test_few_parts_are_dealt_out_and_not_coalesced(spark):
    rows = [(i % 50, 1, 1.0, [1, 2], [3.0, 4.0]) for i in range(200)]
    df = spark.createDataFrame(rows, "shot_id long, channel_id int, label double, idx array<int>, val array<double>")
    few = in_few_parts(df, 2)
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    parts = few.selectExpr(f"pmod(hash(shot_id), {shuffled})", "shot_id").rdd.glom().collect()
    assert len(parts) == 2 and all(p == sorted(p) for p in parts)
    assert sorted(r[1] for p in parts for r in p) == list(range(50))
    # A coalesced task keeps memory of every shuffle partition that it works through.
    assert "Coalesce" not in few._jdf.queryExecution().executedPlan().toString()
