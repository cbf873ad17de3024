"""Categorical encoding, column operators, labels and keyed draws on rows built here."""

import json

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from mlyard.functions import labels
from mlyard.functions.keys import fold_of, split_side
from mlyard.operators import encode, split


def test_dummy_coder_drops_baseline_and_marker(spark, tmp_path):
    fit_rows = spark.createDataFrame([(i, v) for i, v in enumerate(["a", "b", " c", "?", "b "])], "id long, g string")
    coder = encode.DummyCoder(inputCols=["g"], baselinesJson=json.dumps({"g": "a"}), unknownDropped=["g"])
    model = coder.fit(fit_rows)
    assert model.levels() == {"g": ["b", "c"]}
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "?"), (4, None), (5, "z"), (6, " c ")], "id long, g string")
    out = {r["id"]: (r["g_b"], r["g_c"]) for r in model.transform(rows).collect()}
    assert out == {1: (0, 0), 2: (1, 0), 3: (0, 0), 4: (0, 0), 5: (0, 0), 6: (0, 1)}
    path = str(tmp_path / "chain")
    Pipeline(stages=[coder]).fit(fit_rows).write().save(path)
    again = PipelineModel.load(path).transform(rows).select("id", "g_b", "g_c").collect()
    assert {r["id"]: (r["g_b"], r["g_c"]) for r in again} == out


def test_dummy_coder_rejects_name_clash(spark):
    rows = spark.createDataFrame([(1, "b", 0)], "id long, g string, g_b int")
    model = encode.DummyCoderModel(inputCols=["g"], levelsJson=json.dumps({"g": ["b"]}))
    with pytest.raises(ValueError):
        model.transform(rows)


def test_levels_positions_in_code_point_order(spark):
    df = spark.createDataFrame([("private",), ("Private",), (" Private",), ("México",), ("Mexico",), (None,)], "c string")
    lv = encode.ranked_levels(encode.level_counts(df, ["c"])).collect()
    got = [(r["level"], r["position"], r["n_rows"]) for r in sorted(lv, key=lambda r: r["position"])]
    assert got == [("Mexico", 1, 1), ("México", 2, 1), ("Private", 3, 2), ("private", 4, 1)]


def test_column_with_very_many_levels(spark):
    df = spark.range(150_000).select("id", F.format_string("%06d", "id").alias("c"))
    codes = encode.sparse_codes(df, "id", encode.level_counts(df, ["c"]), ["c"])
    assert codes.filter("position = id + 1 and n_levels = 150000").count() == codes.count() == 150_000


def test_white_space_around_values(spark):
    df = spark.createDataFrame([("\tPrivate\n",), ("\u00a0Private \u3000",), ("Private",), ("a b",)], "c string")
    assert {r["level"]: r["n_rows"] for r in encode.level_counts(df, ["c"]).collect()} == {"Private": 3, "a b": 1}


def test_sparse_codes_and_nulls(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "id long, c string")
    out = {r["id"]: (r["position"], r["n_levels"]) for r in encode.sparse_codes(df, "id", encode.level_counts(df, ["c"]), ["c"]).collect()}
    assert out == {1: (1, 2), 2: (None, 2), 3: (2, 2)}


def test_drop_and_attach_errors(spark):
    df = spark.createDataFrame([(1, "a")], "id long, c string")
    with pytest.raises(ValueError):
        encode.drop_columns(df, ["missing"])
    with pytest.raises(ValueError):
        encode.attach_block(df, spark.createDataFrame([(1, "z")], "id long, c string"), "id")


def test_attach_keeps_repeats_once(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id long, c string")
    block = spark.createDataFrame([(1, 7), (2, 8)], "id long, k int")
    assert sorted((r["id"], r["k"]) for r in encode.attach_block(df, block, "id").collect()) == [(1, 7), (1, 7), (2, 8)]


def test_labels(spark):
    df = spark.createDataFrame([(1964,), (1965,), (None,), (0,)], "year int")
    assert [r[0] for r in df.select(labels.era_label("year")).collect()] == [0.0, 1.0, None, None]
    inc = spark.createDataFrame([("<=50K",), (">50K",), ("<=50K.",), (" <=50K ",), ("<=50k",), (None,)], "income string")
    assert [r[0] for r in inc.select(labels.income_label("income")).collect()] == [0.0, 1.0, 1.0, 0.0, 1.0, None]


def test_keyed_draws_are_repeatable_and_balanced(spark):
    df = spark.range(20_000).select(F.col("id").alias("k"))
    a = df.select("k", split_side("k").alias("s"), fold_of("k").alias("f"))
    b = df.repartition(7).select("k", split_side("k").alias("s"), fold_of("k").alias("f"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter("s = 'train'").count() / 20_000
    assert 0.58 < share < 0.62
    folds = {r["f"]: r["count"] for r in a.filter("s = 'train'").groupBy("f").count().collect()}
    assert set(folds) == {0, 1, 2} and min(folds.values()) / sum(folds.values()) > 0.3
    other = df.select(split_side("k", seed=12).alias("s")).filter("s = 'train'").count()
    assert other != a.filter("s = 'train'").count() or sorted(
        df.select("k", split_side("k", seed=12).alias("s")).collect()) != sorted(a.select("k", "s").collect())


def test_single_class_fold_is_refused(spark):
    df = spark.createDataFrame([(1.0, "train", 0), (1.0, "train", 1), (0.0, "train", 1), (0.0, "test", None)],
                               "label double, split string, fold int")
    bad = split.split_balance(df).filter("single_class").count()
    assert bad == 2
    ok = spark.createDataFrame([(1.0, "train", 0), (0.0, "train", 0), (0.0, "test", None)],
                               "label double, split string, fold int")
    split.require_two_classes(ok)
    with pytest.raises(ValueError):
        split.require_two_classes(df)


def test_levels_are_ranked_across_partitions(spark):
    levels = {c: sorted({f"{chr(0x41 + i * 37 % 9000)}{i % 101}" for i in range(n)}) for c, n in (("a", 3000), ("b", 1), ("c", 500))}
    rows = [(c, level, 1) for c, of in levels.items() for level in of]
    counts = spark.createDataFrame(rows, "column string, level string, n_rows long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions would be joined
    try:
        ranked = encode.ranked_levels(counts).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r["column"], r["level"]): r["position"] for r in ranked} == {(c, v): i + 1 for c, of in levels.items() for i, v in enumerate(of)}
    assert len(ranked) == len(rows)
