"""Models fed from text files, models saved once and loaded by later jobs, filled years and group errors."""

import uuid

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from mlyard.operators.quarantine import reopen
from mlyard.plans import census, shots, songs
from mlyard.session import shared_dir
from mlyard.sources.tables import TIMBRE_FEATURES, read_table
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


def new_folder(spark):
    return f"{shared_dir(spark)}/text-{uuid.uuid4().hex}"


def write_lines(spark, lines, more):
    """The lines of a table, and some more that are made up for the test."""
    path = new_folder(spark)
    extra = spark.createDataFrame([(x,) for x in more], "value string")
    lines.toDF("value").unionByName(extra).repartition(3).write.text(path)
    return path


def test_era_from_text_agrees_with_the_table(spark):
    columns = ["year", *TIMBRE_FEATURES, "song_id"]
    lines = songs.songs(spark, FOLDER).select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]))
    odd = ["", "1999,1,2", ",".join(["1999"] + ["1.5"] * 89 + ["x", "7"]), ",".join(["0"] + ["1.5"] * 90 + ["7"])]
    store, model = new_folder(spark), new_folder(spark)
    got = {r["split"]: r for r in songs.era_from_text(spark, write_lines(spark, lines, odd), store, model).collect()}
    want = {r["split"]: r for r in songs.era_logistic_cv(spark, FOLDER).collect()}
    for side, r in want.items():
        assert got[side]["n_rows"] == r["n_rows"] and got[side]["reg_param"] == r["reg_param"]
        assert got[side]["auc"] == pytest.approx(r["auc"], abs=1e-3)
    kept = reopen(spark, store)
    assert kept.rows.count() == sum(r["n_rows"] for r in got.values())
    assert kept.rows.count() + kept.quarantine.count() == lines.count() + len(odd)
    assert set(odd) <= {r["line"] for r in kept.quarantine.collect()}
    assert LogisticRegressionModel.load(model).getRegParam() == got["test"]["reg_param"]


def test_one_saved_search_serves_all_scoring_jobs(spark, monkeypatch):
    prepared = songs.era_prepared(spark, FOLDER)
    path = songs.tune_era_model(prepared)
    prepared.unpersist()
    monkeypatch.setattr(songs.tuning, "grid_search", None)  # a second search would fail
    scored = {r["song_id"]: r for r in songs.batch_score(spark, FOLDER, path).collect()}
    classes = songs.decision_threshold(spark, FOLDER, path).collect()
    assert all(r["probability"] == scored[r["song_id"]]["probability"] for r in classes)
    table = {r["threshold"]: r for r in songs.confusion_by_threshold(spark, FOLDER, path).collect()}
    assert table[0.55]["tp"] + table[0.55]["fp"] == sum(r["pred_055"] for r in classes)


def test_shots_from_text(spark):
    pairs = F.transform(F.arrays_zip("idx", "val"), lambda p: F.concat_ws(":", p["idx"], F.coalesce(p["val"].cast("string"), F.lit(""))))
    line = F.rtrim(F.concat_ws(" ", F.col("shot_id").cast("string"), F.array_join(pairs, " ")))  # an id alone has no features
    lines = read_table(spark, FOLDER, "tv_shots").select(line)
    odd = ["", "77 2:1.0 1:1.0", "78 1:", "79 1:1.0  2:1.0", "80 4126:1.0", "9007199254740993", "9007199254740992"]
    store, model = new_folder(spark), new_folder(spark)
    got = shots.kmeans_from_text(spark, write_lines(spark, lines, odd), 3, 20, 11, store, model).collect()
    kept = reopen(spark, store)
    assert {r["line"] for r in kept.quarantine.collect()} == set(odd[:5])
    assert kept.rows.where("shot_id > 9007199254740991").count() == 2  # ids beyond the reach of a double
    assert sorted(r["cluster"] for r in got) == [0, 1, 2]
    assert sum(r["n_rows"] for r in got) == kept.rows.select("shot_id").distinct().count()
    centres = np.array([r["centre"] for r in sorted(got, key=lambda r: r["cluster"])])
    assert np.allclose(centres, KMeansModel.load(model).clusterCenters())
    vectors = np.stack([r["features"].toArray() for r in shots.shot_ops.unit_vectors(kept.rows).collect()])
    assert sum(r["cost"] for r in got) == pytest.approx(((vectors[:, None] - centres) ** 2).sum(2).min(1).sum())
    assert sum(r["cost"] for r in got) <= ((vectors - vectors.mean(0)) ** 2).sum()


def test_years_are_kept_or_predicted(spark, tmp_path):
    df = songs.songs(spark, FOLDER)
    some = df.where("song_id % 7 = 0").withColumn("song_id", -F.col("song_id"))  # more songs without a year, made up for the test
    more = some.withColumn("year", F.when(F.col("song_id") % 2 == 0, 0)).withColumn("avg02", F.when(F.col("song_id") % 3 != 0, F.col("avg02")))
    folder = str(tmp_path / "more")
    df.unionByName(more).unionByName(more).write.parquet(f"{folder}/song_timbre.parquet")
    got = {r["song_id"]: r for r in songs.song_year_backfill(spark, folder).collect()}
    rows = df.unionByName(more).collect()
    known = [r for r in rows if r["year"] and None not in r[2:]]
    x, y = np.array([r[2:] for r in known], float), np.array([r["year"] for r in known], float)
    centred = x - x.mean(0)
    covariance = centred.T @ centred / len(x)
    beta = np.linalg.solve(covariance + 0.01 / y.std(ddof=1) * np.diag(centred.var(0)), centred.T @ (y - y.mean()) / len(x))
    assert set(got) == {r["song_id"] for r in rows}
    for r in rows:
        want = (r["year"], "given") if r["year"] else (None, "unknown") if None in r[2:] else (y.mean() + (np.array(r[2:]) - x.mean(0)) @ beta, "predicted")
        assert got[r["song_id"]]["origin"] == want[1]
        assert got[r["song_id"]]["year"] == (want[0] if want[0] is None else pytest.approx(want[0], abs=0.05))
    assert {r["origin"] for r in got.values()} == {"given", "predicted", "unknown"}

    untaught = str(tmp_path / "none")
    df.where("song_id % 7 = 0").withColumn("year", F.lit(None).cast("int")).write.parquet(f"{untaught}/song_timbre.parquet")
    assert {(r["year"], r["origin"]) for r in songs.song_year_backfill(spark, untaught).collect()} == {(None, "unknown")}


def test_group_errors(spark):
    rows = [("White", " F", 1.0, 1.0), (" white ", "f", 1.0, 0.0), ("WHITE", None, 0.0, 1.0), (None, "f", 0.0, 0.0), (None, "m", 0.0, 1.0)]
    scored = spark.createDataFrame(rows, "race string, sex string, label double, prediction double")
    got = {(r["attribute"], r["level"]): tuple(r)[2:] for r in census.group_errors(scored, ["sex", "race"]).collect()}
    assert got == {
        ("race", "white"): (3, 2, 2, 0.5, 1.0), ("race", None): (2, 0, 1, None, 0.5),
        ("sex", "f"): (3, 2, 1, 0.5, 0.0), ("sex", None): (1, 0, 1, None, 1.0), ("sex", "m"): (1, 0, 1, None, 1.0)}


def test_income_group_errors_cover_the_scored_rows(spark):
    groups = census.income_group_errors(spark, FOLDER).collect()
    scored = census.income_chain_fit_score(spark, FOLDER).collect()
    want = len(scored), sum(r["label"] for r in scored), sum(r["prediction"] for r in scored)
    for attribute in ("sex", "race"):
        of = [r for r in groups if r["attribute"] == attribute]
        assert tuple(sum(r[c] for r in of) for c in ("n_rows", "positives", "predicted")) == want
