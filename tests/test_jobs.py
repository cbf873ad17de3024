"""Laws of the end-to-end jobs on the sf0.01 tables."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from mlyard.plans import census, shots, songs
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


def duck(sql):
    con = duckdb.connect()
    for t in ("song_timbre", "census_records", "tv_shots"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{FOLDER}/{t}.parquet')")
    return con.execute(sql).fetchall()


def valid_song_count():
    cols = ", ".join(f"avg{i:02d}" for i in range(1, 13)) + ", " + ", ".join(f"cov{i:02d}" for i in range(1, 79))
    cond = " AND ".join(f"{c.strip()} IS NOT NULL" for c in cols.split(","))
    return duck(f"SELECT count(*) FROM song_timbre WHERE year IS NOT NULL AND year <> 0 AND {cond}")[0][0]


def test_era_cv_report_covers_valid_rows(spark):
    rows = {r["split"]: r for r in songs.era_logistic_cv(spark, FOLDER).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"]["n_rows"] + rows["test"]["n_rows"] == valid_song_count()
    assert rows["train"]["reg_param"] in (0.1, 0.01)
    assert 0.5 < rows["test"]["auc"] <= 1.0


def test_decisions_and_confusion_agree(spark):
    d = songs.decision_threshold(spark, FOLDER).collect()
    assert all(r["pred_055"] <= r["pred_02"] for r in d)
    c = {r["threshold"]: r for r in songs.confusion_by_threshold(spark, FOLDER).collect()}
    assert all(r["tp"] + r["fp"] + r["tn"] + r["fn"] == len(d) for r in c.values())
    assert c[0.2]["tp"] + c[0.2]["fp"] == sum(r["pred_02"] for r in d)


def test_ridge_reports_recompute_from_coefficients(spark):
    coef = {r["term"]: r["coefficient"] for r in songs.year_ridge_fit(spark, FOLDER).collect()}
    prepared = songs.year_prepared(spark, FOLDER)
    rows = prepared.select("year", "split", "features").collect()
    names = [f"avg{i:02d}" for i in range(1, 13)] + [f"cov{i:02d}" for i in range(1, 79)]
    beta = np.array([coef[n] for n in names])
    by_split = {}
    for r in rows:
        by_split.setdefault(r["split"], []).append(float(r["year"]) - (coef["intercept"] + r["features"].toArray() @ beta))
    report = {r["split"]: r for r in songs.train_test_report(spark, FOLDER).collect()}
    for side, errs in by_split.items():
        assert report[side]["n_rows"] == len(errs)
        assert report[side]["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errs))), rel=1e-9)
    decades = songs.ridge_error_by_decade(spark, FOLDER).collect()
    assert sum(r["n_rows"] for r in decades) == report["test"]["n_rows"]


def test_pca_scope_all_equals_pca_job(spark):
    scope = {(r["scope"], r["split"]): r for r in songs.pca_scope_report(spark, FOLDER).collect()}
    plain = {r["split"]: r for r in songs.era_logistic_pca_cv(spark, FOLDER).collect()}
    assert len(scope) == 4
    for side in ("train", "test"):
        assert scope[("all", side)]["n_rows"] == plain[side]["n_rows"] == scope[("train", side)]["n_rows"]
        assert scope[("all", side)]["auc"] == pytest.approx(plain[side]["auc"], abs=1e-9)


def test_kmeans_reload_matches_saved_cost(spark):
    saved = shots.shots_kmeans_save(spark, FOLDER).collect()
    scored = shots.kmeans_reload_score(spark, FOLDER).collect()
    assert sum(r["n_rows"] for r in saved) == len(scored) == len({r["shot_id"] for r in scored})
    assert sum(r["distance"] ** 2 for r in scored) == pytest.approx(sum(r["cost"] for r in saved), rel=1e-9)
    profile = shots.cluster_channel_profile(spark, FOLDER).collect()
    assert sum(r["n_shots"] for r in profile) == len(scored)
    assert all(0.0 <= r["commercial_share"] <= 1.0 for r in profile)


def test_mixture_jobs_laws(spark):
    saved = shots.shots_gmm_save(spark, FOLDER).collect()
    assert sum(r["weight"] for r in saved) == pytest.approx(1.0) and all(r["weight"] > 0 for r in saved)
    assert all(len(r["mean"]) == 4125 for r in saved)
    scored = shots.gmm_reload_score(spark, FOLDER).collect()
    assert all(sum(r["probability"]) == pytest.approx(1.0) for r in scored)
    reduced = shots.shots_pca_gmm(spark, FOLDER).collect()
    assert sum(r["n_rows"] for r in reduced) == len(scored)
    comps = shots.gmm_components(spark, FOLDER).collect()
    assert len(comps) == 32
    cov = {(r["component"], r["i"], r["j"]): r["cov"] for r in comps}
    assert all(cov[(c, i, j)] == pytest.approx(cov[(c, j, i)]) for c, i, j in cov)


def test_income_chain_round_trip(spark):
    rows = census.income_chain_fit_score(spark, FOLDER).collect()
    assert all((r["probability"] > 0.2) == (r["prediction"] == 1.0) for r in rows)
    gbt = census.income_gbt_classify(spark, FOLDER).collect()
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1.0) for r in gbt)


def test_export_file_feeds_models(spark):
    exported = census.census_encode_export(spark, FOLDER)
    assert len(exported.columns) == 1 + 82 + 1
    report = {r["split"]: r for r in census.income_logistic_cv(spark, FOLDER).collect()}
    assert report["train"]["n_rows"] + report["test"]["n_rows"] == exported.count()
    assert exported.filter(F.col("income").isNull()).count() == 0


def test_streams_agree_with_batch_jobs(spark):
    from mlyard.plans import streams

    batch = {r["shot_id"]: r["cluster"] for r in shots.kmeans_reload_score(spark, FOLDER).collect()}
    streamed = {r["shot_id"]: r["cluster"] for r in streams.stream_assign_shots(spark, FOLDER).collect()}
    assert streamed == batch

    scored = streams.stream_score_census(spark, FOLDER).collect()
    chain = {r["person_id"]: r["probability"] for r in census.income_chain_fit_score(spark, FOLDER).collect()}
    common = [r for r in scored if r["person_id"] in chain]
    assert common and all(r["probability"] == pytest.approx(chain[r["person_id"]], rel=1e-12) for r in common)
    assert len(scored) == census.census_encode_export(spark, FOLDER).count()

    coef = {r["term"]: r["coefficient"] for r in songs.year_ridge_fit(spark, FOLDER).collect()}
    names = [f"avg{i:02d}" for i in range(1, 13)] + [f"cov{i:02d}" for i in range(1, 79)]
    raw = {r["song_id"]: r for r in spark.read.parquet(f"{FOLDER}/song_timbre.parquet").collect()
           if all(r[n] is not None for n in names)}
    preds = streams.stream_score_timbre(spark, FOLDER).collect()
    assert len(preds) == sum(1 for r in spark.read.parquet(f"{FOLDER}/song_timbre.parquet").collect()
                             if all(r[n] is not None for n in names))
    for p in preds[:50]:
        row = raw[p["song_id"]]
        expect = coef["intercept"] + sum(coef[n] * row[n] for n in names)
        assert p["prediction"] == pytest.approx(expect, rel=1e-9)


def test_quantiles_within_rank_error_and_distinct_counts(spark):
    rows = songs.timbre_quantiles_approx(spark, FOLDER).collect()
    assert len(rows) == 91 * 5
    for r in rows:
        if r["column"] not in ("year", "avg01", "cov78"):
            continue
        below, equal, n = duck(
            f"SELECT count(*) FILTER (WHERE {r['column']} < {r['value']}), "
            f"count(*) FILTER (WHERE {r['column']} = {r['value']}), count({r['column']}) FROM song_timbre")[0]
        target = r["p"] * n
        assert below - 0.001 * n - 1 <= target <= below + equal + 0.001 * n + 1
    approx = {r["column"]: r["approx_distinct"] for r in census.census_level_count_approx(spark, FOLDER).collect()}
    exact = dict(duck("SELECT 'workclass', count(DISTINCT trim(workclass)) FROM census_records UNION ALL "
                      "SELECT 'native_country', count(DISTINCT trim(native_country)) FROM census_records"))
    for c, e in exact.items():
        assert abs(approx[c] - e) <= 0.05 * e


def test_grid_table_and_binned_auc_laws(spark):
    grid = songs.cv_grid_table(spark, FOLDER).collect()
    assert sorted(r["reg_param"] for r in grid) == [0.01, 0.1]
    chosen = [r for r in grid if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["mean_auc"] == max(r["mean_auc"] for r in grid)
    assert all(0.0 <= r["mean_auc"] <= 1.0 and r["threshold"] == 0.2 for r in grid)
    exact = songs.auc_exact(spark, FOLDER).first()
    binned = songs.auc_binned_approx(spark, FOLDER).first()
    assert binned["n_rows"] == exact["n_pos"] + exact["n_neg"] == valid_song_count()
    assert abs(binned["auc"] - exact["auc"]) <= 1e-3


def test_song_profiles_of_empty_and_null_columns(spark, tmp_path):
    rows = songs.songs(spark, data_dir("sf0.001"))
    rows.limit(0).write.parquet(str(tmp_path / "none" / "song_timbre.parquet"))
    rows.withColumn("avg03", F.lit(None).cast("double")).write.parquet(str(tmp_path / "null" / "song_timbre.parquet"))
    stats = songs.timbre_column_stats(spark, str(tmp_path / "none")).collect()
    assert len(stats) == len(songs.NUMERIC_COLUMNS) and {(r["n"], r["n_null"], r["mean"]) for r in stats} == {(0, 0, None)}
    cut = songs.timbre_quantiles_approx(spark, str(tmp_path / "null"))
    assert [r["value"] for r in cut.where("column = 'avg03'").collect()] == [None] * len(songs.QUANTILES)


def test_k_sweep_reports_the_cost_of_the_final_centres(spark):
    cost = {r["k"]: r["cost"] for r in shots.kmeans_k_sweep(spark, data_dir("sf0.001")).collect()}
    prepared = shots._unit(spark, data_dir("sf0.001"))
    centres = np.array(shots.fit_kmeans(prepared, 5).clusterCenters())
    rows = np.stack([r["features"].toArray() for r in prepared.select("features").collect()])
    assert cost[5] == pytest.approx(((rows[:, None] - centres) ** 2).sum(2).min(1).sum())
