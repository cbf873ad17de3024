"""AUC, RMSE and confusion counts against brute force on rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from mlyard.operators import metrics


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y != 1.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_small_exact_case(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)], "score double, label double")
    row = metrics.exact_auc(df, "score", "label").first()
    assert row["auc"] == pytest.approx(0.875)
    assert (row["n_pos"], row["n_neg"]) == (2, 2)


@pytest.mark.parametrize("n_buckets", [1, 3, 256])
def test_auc_matches_brute_force_with_ties_and_groups(spark, n_buckets):
    rnd = random.Random(5)
    rows = [(g, float(rnd.randint(0, 30)), float(rnd.random() < 0.3 + 0.01 * i % 7)) for i in range(400)
            for g in ("a", "b")]
    rows += [("a", None, 1.0), ("b", 3.0, None)]  # nulls are ignored
    df = spark.createDataFrame(rows, "g string, score double, label double")
    got = {r["g"]: r["auc"] for r in metrics.exact_auc(df, "score", "label", ["g"], n_buckets).collect()}
    for g in ("a", "b"):
        sub = [(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None]
        assert got[g] == pytest.approx(brute_auc(sub), abs=1e-12)


def test_auc_buckets_follow_the_scores(spark, monkeypatch):
    monkeypatch.setattr(metrics, "SCORES_PER_BUCKET", 7)
    rnd = random.Random(9)
    rows = [(float(rnd.randint(0, 90)), float(rnd.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, label double")
    assert metrics.exact_auc(df, "score", "label").first()["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)


def test_auc_of_billions_of_rows(spark):
    n = 4 * 10**9
    row = spark.sql(f"SELECT 0.75D * {n} * {n}D AS wins, {n}L AS n_pos, {n}L AS n_neg").select(
        metrics.area(F.col("wins"), F.col("n_pos"), F.col("n_neg"))).first()
    assert row[0] == pytest.approx(0.75)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.2, 1.0)], "score double, label double")
    row = metrics.exact_auc(df, "score", "label").first()
    assert row["auc"] is None and row["n_neg"] == 0


def test_auc_empty_input_gives_one_row(spark):
    df = spark.createDataFrame([], "score double, label double")
    rows = metrics.exact_auc(df, "score", "label").collect()
    assert len(rows) == 1 and rows[0]["auc"] is None


def test_binned_auc_within_error(spark):
    df = spark.range(50_000).select(
        (F.rand(3) + F.when(F.col("id") % 3 == 0, 0.4).otherwise(0.0)).alias("score"),
        (F.col("id") % 3 == 0).cast("double").alias("label"),
    )
    exact = metrics.exact_auc(df, "score", "label").first()["auc"]
    approx = metrics.binned_auc(df, "score", "label", 1000).first()
    assert approx["n_rows"] == 50_000
    assert abs(approx["auc"] - exact) < 1e-3


def test_rmse_and_confusion(spark):
    df = spark.createDataFrame(
        [("x", 1.0, 0.9, 1.0), ("x", 0.0, 0.55, 0.0), ("y", 1.0, 0.2, 3.0), ("y", 0.0, 0.1, 0.0)],
        "g string, label double, probability double, prediction double")
    r = {row["g"]: row for row in metrics.rmse_by(df, "label", "prediction", ["g"]).collect()}
    assert r["x"]["rmse"] == pytest.approx(0.0)
    assert r["y"]["rmse"] == pytest.approx((4.0 / 2) ** 0.5)
    c = {row["threshold"]: row for row in metrics.confusion_counts(df, "probability", "label", [0.55, 0.2]).collect()}
    assert (c[0.55]["tp"], c[0.55]["fp"], c[0.55]["tn"], c[0.55]["fn"]) == (1, 0, 2, 1)
    assert (c[0.2]["tp"], c[0.2]["fp"], c[0.2]["tn"], c[0.2]["fn"]) == (1, 1, 1, 1)
