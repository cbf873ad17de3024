"""Jobs on the wide song table: era classification and release-year regression.

Every job reads ``song_timbre`` from the given folder, quarantines rows that
cannot train a model (unknown year or a missing feature), splits by song key
with seed 11 (about 60/40, copies of a song on one side) and uses three keyed
folds of the training side for tuning. The model jobs store all rows, those in
quarantine apart from the others, in the folder ``store``; see ``operators.quarantine``.
"""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegressionModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.functions import labels
from mlyard.operators import linear, metrics, pca, split, trees, tuning
from mlyard.operators.quarantine import checked
from mlyard.operators.songs import feature_array, features_complete, labelled_songs, prepared_songs, song_problems, valid_songs, with_split
from mlyard.session import fresh_path, written
from mlyard.sources.tables import TIMBRE_FEATURES, songs
from mlyard.sources.text import checked_songs

SEED = 11
PCA_K = pca.half_width(len(TIMBRE_FEATURES))
REG_GRID = [0.1, 0.01]
CV_THRESHOLD = 0.2
FIT_THRESHOLD = 0.55
GBT_STEPS = [0.1, 0.5]
GBT_BINS = [40, 45]


# ---------------------------------------------------------------- preparation

def _prepared(spark: SparkSession, folder: str, label: Column, store: str | None) -> DataFrame:
    return labelled_songs(checked(songs(spark, folder), song_problems(), store).rows, label, SEED).persist()


def era_prepared(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    return _prepared(spark, folder, labels.era_label("year"), store)


def year_prepared(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    return _prepared(spark, folder, labels.year_target("year"), store)


def _with_projection(prepared: DataFrame, k: int = PCA_K) -> DataFrame:
    """Replace ``features`` by the projection on components fitted on all rows given."""
    comps = pca.fit_components(prepared, k)
    out = pca.project(prepared, comps, "features", "_proj").drop("features").withColumnRenamed("_proj", "features")
    return out.persist()


# --------------------------------------------------------------- simple views

def era_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every row: song_id, year and the 0/1 era label (null when the year is unknown)."""
    df = songs(spark, folder)
    return df.select("song_id", "year", labels.era_label("year").alias("label"))


def year_target(spark: SparkSession, folder: str) -> DataFrame:
    """Every row: song_id and the year as a double regression target."""
    return songs(spark, folder).select("song_id", labels.year_target("year").alias("label"))


def assemble_timbre_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Every row: the 90 features in source order as one array (null if any is missing)."""
    return songs(spark, folder).select("song_id", feature_array().alias("features"))


def keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    return split.keyed_split(songs(spark, folder).select("song_id"), "song_id", SEED)


def fold_assign(spark: SparkSession, folder: str) -> DataFrame:
    return split.fold_assign(songs(spark, folder).select("song_id"), "song_id", SEED)


def split_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and era positives per split side and training fold."""
    return split.split_balance(prepared_songs(songs(spark, folder), labels.era_label("year"), SEED))


# ------------------------------------------------------------------- profiles

NUMERIC_COLUMNS = ["year"] + TIMBRE_FEATURES
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _long_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """(column, value) for every numeric cell; the expansion is pipelined into
    the map-side partial aggregation, so it is never materialised."""
    df = songs(spark, folder).select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS])
    return df.unpivot([], NUMERIC_COLUMNS, "column", "value")


def _every_column(spark: SparkSession, found: DataFrame) -> DataFrame:
    """One row for each numeric column, also where the table is empty."""
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, NUMERIC_COLUMNS))).alias("column"))
    return names.join(found, "column", "left")


def timbre_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, nulls, mean, sample standard deviation, min and max of every numeric column.

    One scan and one aggregation grouped by column name (91 groups).
    """
    x = F.col("value")
    found = _long_numeric(spark, folder).groupBy("column").agg(
        F.count(x).alias("n"),
        F.sum(F.when(x.isNull(), 1).otherwise(0)).cast("bigint").alias("n_null"),
        F.avg(x).alias("mean"),
        F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("stddev"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    return _every_column(spark, found).fillna(0, ["n", "n_null"])


def timbre_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1/25/50/75/99 % quantiles of every numeric column in one pass.

    Relative rank error is 1/accuracy (1e-4 by default).
    """
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    q = _long_numeric(spark, folder).groupBy("column").agg(
        F.percentile_approx("value", QUANTILES, accuracy).alias("q")
    )
    values = F.coalesce("q", F.array_repeat(F.lit(None).cast("double"), len(QUANTILES)))  # a column without values has none
    return _every_column(spark, q).select("column", F.inline(F.arrays_zip(probs.alias("p"), values.alias("value"))))


# ------------------------------------------------------------------------ PCA

def timbre_pca_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Loadings and explained-variance ratio of the top 45 components of the valid rows."""
    prepared = era_prepared(spark, folder)
    comps = pca.fit_components(prepared, PCA_K)
    prepared.unpersist()
    return pca.loadings_table(spark, comps, TIMBRE_FEATURES)


def timbre_pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid row projected on the 45 components (mean not subtracted), with its era label."""
    prepared = era_prepared(spark, folder)
    comps = pca.fit_components(prepared, PCA_K)
    return written(pca.project(prepared, comps, as_vector=False).select("song_id", "label", "projected"), prepared)


# ------------------------------------------------------------ single fits

def _train(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("split") == "train")


def era_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of one logistic regression of the era label on the training songs."""
    prepared = era_prepared(spark, folder)
    model = linear.logistic(0.01, 10, FIT_THRESHOLD).fit(_train(prepared))
    prepared.unpersist()
    return linear.coefficient_table(spark, model, TIMBRE_FEATURES)


def fit_year_ridge(prepared: DataFrame, reg_param: float = 0.01):
    return linear.ridge(reg_param).fit(_train(prepared))


def year_ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of one ridge regression of the year on the training songs."""
    prepared = year_prepared(spark, folder)
    model = fit_year_ridge(prepared)
    prepared.unpersist()
    return linear.coefficient_table(spark, model, TIMBRE_FEATURES)


def _era_gbt(step: float = 0.1, bins: int = 32) -> GBTRegressor:
    return trees.gbt_regressor(step_size=step, max_bins=bins, seed=SEED)


def era_gbt_regress(spark: SparkSession, folder: str) -> DataFrame:
    """One boosted-tree ensemble on the 0/1 era label: weight, depth and size of each tree."""
    prepared = era_prepared(spark, folder)
    model = _era_gbt().fit(_train(prepared))
    prepared.unpersist()
    return trees.ensemble_table(spark, model)


# ------------------------------------------------------------ tuned jobs

def _logistic_grid(est):
    return ParamGridBuilder().addGrid(est.threshold, [CV_THRESHOLD]).addGrid(est.regParam, REG_GRID).build()


def _ridge_grid(est):
    return ParamGridBuilder().addGrid(est.regParam, REG_GRID).build()


def _gbt_grid(est):
    return ParamGridBuilder().addGrid(est.stepSize, GBT_STEPS).addGrid(est.maxBins, GBT_BINS).build()


def _tune(prepared: DataFrame, estimator, grid, evaluator) -> tuning.Tuned:
    if evaluator.getMetricName() == "areaUnderROC":
        split.require_two_classes(prepared)
    return tuning.grid_search(estimator, grid, evaluator, _train(prepared))


def _margin(scored: DataFrame) -> DataFrame:
    return scored.withColumn("raw", vector_to_array("rawPrediction")[1])


def _auc_report(prepared: DataFrame, model) -> DataFrame:
    scored = _margin(model.transform(prepared))
    out = metrics.exact_auc(scored, "raw", "label", ["split"])
    return out.select("split", (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "auc")


def _logistic_cv(prepared: DataFrame) -> tuple[DataFrame, tuning.Tuned]:
    est = linear.logistic(0.01, 10, CV_THRESHOLD)
    tuned = _tune(prepared, est, _logistic_grid(est), tuning.auc_evaluator())
    reg = tuned.candidates[tuned.best_index]["regParam"]
    report = _auc_report(prepared, tuned.best).withColumn("reg_param", F.lit(float(reg)))
    return report, tuned


def era_logistic_cv(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Era classifier tuned over regParam {0.1, 0.01} on 3 keyed folds; train and test AUC."""
    prepared = era_prepared(spark, folder, store)
    return written(_logistic_cv(prepared)[0], prepared)


def era_logistic_pca_cv(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """As ``era_logistic_cv`` on the 45 components fitted on all valid rows."""
    prepared = era_prepared(spark, folder, store)
    projected = _with_projection(prepared)
    return written(_logistic_cv(projected)[0], projected, prepared)


def cv_grid_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of the era logistic search with its mean fold AUC and the choice."""
    prepared = era_prepared(spark, folder)
    _, tuned = _logistic_cv(prepared)
    prepared.unpersist()
    rows = [
        (float(c["regParam"]), float(c["threshold"]), float(m), i == tuned.best_index)
        for i, (c, m) in enumerate(zip(tuned.candidates, tuned.metrics))
    ]
    return spark.createDataFrame(rows, "reg_param double, threshold double, mean_auc double, chosen boolean")


def pca_scope_report(spark: SparkSession, folder: str) -> DataFrame:
    """Era logistic job with components fitted on all rows versus on training rows only.

    The 'train' scope puts PCA inside the tuned pipeline, so every fold and the
    final refit learn their own components from their own training rows.
    """
    prepared = era_prepared(spark, folder)
    all_rows = _logistic_cv(_with_projection(prepared))[0].select(F.lit("all").alias("scope"), "split", "n_rows", "auc")

    est = linear.logistic(0.01, 10, CV_THRESHOLD).setFeaturesCol("pca_features")
    pipe = Pipeline(stages=[PCA(k=PCA_K, inputCol="features", outputCol="pca_features"), est])
    tuned = _tune(prepared, pipe, _logistic_grid(est), tuning.auc_evaluator())
    train_rows = _auc_report(prepared, tuned.best).select(F.lit("train").alias("scope"), "split", "n_rows", "auc")
    return written(all_rows.unionByName(train_rows), prepared)


def _ridge_report(prepared: DataFrame, tuned: tuning.Tuned) -> DataFrame:
    scored = tuned.best.transform(prepared)
    reg = tuned.candidates[tuned.best_index]["regParam"]
    return metrics.rmse_by(scored, "label", "prediction", ["split"]).withColumn("reg_param", F.lit(float(reg)))


def _ridge_cv(prepared: DataFrame) -> DataFrame:
    est = linear.ridge(0.01)
    return _ridge_report(prepared, _tune(prepared, est, _ridge_grid(est), tuning.rmse_evaluator()))


def year_ridge_cv(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Year regression tuned over regParam {0.1, 0.01}; train and test RMSE in years."""
    prepared = year_prepared(spark, folder, store)
    return written(_ridge_cv(prepared), prepared)


def year_ridge_pca_cv(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """As ``year_ridge_cv`` on the 45 components fitted on all valid rows."""
    prepared = year_prepared(spark, folder, store)
    projected = _with_projection(prepared)
    return written(_ridge_cv(projected), projected, prepared)


def _gbt_cv(prepared: DataFrame) -> DataFrame:
    est = _era_gbt()
    tuned = _tune(prepared, est, _gbt_grid(est), tuning.rmse_evaluator())
    best = tuned.candidates[tuned.best_index]
    scored = tuned.best.transform(prepared)
    return metrics.rmse_by(scored, "label", "prediction", ["split"]).select(
        "split", "n_rows", "rmse",
        F.lit(float(best["stepSize"])).alias("step_size"),
        F.lit(int(best["maxBins"])).alias("max_bins"),
    )


def era_gbt_cv(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Boosted regression trees on the 0/1 era label tuned over step size and bins."""
    prepared = era_prepared(spark, folder, store)
    return written(_gbt_cv(prepared), prepared)


def era_gbt_pca_cv(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    prepared = era_prepared(spark, folder, store)
    projected = _with_projection(prepared)
    return written(_gbt_cv(projected), projected, prepared)


def era_gbt_tree_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of the tuned boosted-tree era model, one row per node."""
    prepared = era_prepared(spark, folder)
    est = _era_gbt()
    tuned = _tune(prepared, est, _gbt_grid(est), tuning.rmse_evaluator())
    prepared.unpersist()
    return trees.node_table(spark, tuned.best, TIMBRE_FEATURES)


# ------------------------------------------------------------ saved models and scoring

def tune_era_model(prepared: DataFrame, path: str | None = None) -> str:
    """Search for the era model once and save the winner, which remembers its settings; returns its path."""
    est = linear.logistic(0.01, 10, CV_THRESHOLD)
    path = path or fresh_path(prepared.sparkSession, "era-model")
    _tune(prepared, est, _logistic_grid(est), tuning.auc_evaluator()).best.write().save(path)
    return path


def era_from_text(spark: SparkSession, text: str, store: str | None = None, model_path: str | None = None) -> DataFrame:
    """The era job from delimited text alone: tune once, save, and report both sides with the reloaded model.

    ``text`` holds headerless lines of year, the 90 features and song_id. They are
    parsed once; invalid lines are kept with their text in ``store``.
    """
    songs_read = checked_songs(spark, text, store).rows
    rows = songs_read.select("song_id", labels.era_label("year").alias("label"), array_to_vector("features").alias("features"))
    prepared = with_split(rows, "song_id", SEED).persist()
    model = LogisticRegressionModel.load(tune_era_model(prepared, model_path))
    report = _auc_report(prepared, model).withColumn("reg_param", F.lit(model.getRegParam()))
    return written(report, prepared)


def _era_scores(spark: SparkSession, folder: str, model_path: str | None) -> DataFrame:
    """Test songs scored by the era model saved at ``model_path``, or by one tuned and saved now."""
    prepared = era_prepared(spark, folder)
    model = LogisticRegressionModel.load(model_path or tune_era_model(prepared))
    scored = _margin(model.transform(prepared.filter(F.col("split") == "test")))
    return written(scored.select(
        "song_id", "label", "raw",
        vector_to_array("probability")[1].alias("probability"),
        "prediction",
    ), prepared)


def batch_score(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Test songs scored by the tuned era model: margin, P(1) and the class at 0.2."""
    return _era_scores(spark, folder, model_path)


def decision_threshold(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Classes of the scored test songs at both thresholds, 0.55 and 0.2 (strictly above)."""
    s = _era_scores(spark, folder, model_path)
    return s.select(
        "song_id", "probability",
        (F.col("probability") > 0.55).cast("double").alias("pred_055"),
        (F.col("probability") > 0.2).cast("double").alias("pred_02"),
    )


def confusion_by_threshold(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """tp/fp/tn/fn of the scored test songs at thresholds 0.55 and 0.2."""
    return metrics.confusion_counts(_era_scores(spark, folder, model_path), "probability", "label", [0.55, 0.2])


def song_year_backfill(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every song once, with its known year or one predicted by a saved ridge model, and where it comes from.

    ``origin`` is 'given', 'predicted', or 'unknown' where a feature is missing
    too. Without ``model_path`` the model is fitted to all songs of known year
    and saved first; if there is none, no year is predicted.
    """
    df = songs(spark, folder)
    known, complete = labels.known_year("year"), features_complete()
    if model_path is None and not df.where(known & complete).isEmpty():
        model_path = fresh_path(spark, "year-ridge")
        linear.ridge(0.01).fit(labelled_songs(valid_songs(df), labels.year_target("year"), SEED)).write().save(model_path)
    # Copies are collapsed before the shuffle, and only songs without a year take their features along.
    one = df.groupBy("song_id").agg(
        F.first(labels.year_target("year"), ignorenulls=True).alias("given"),
        F.first(F.when(~known, feature_array()), ignorenulls=True).alias("x"))
    if model_path is None:
        one = one.withColumn("prediction", F.lit(None).cast("double"))
    else:
        blank = F.array_repeat(F.lit(0.0), len(TIMBRE_FEATURES))  # a model takes no null vector
        one = LinearRegressionModel.load(model_path).transform(one.withColumn("features", array_to_vector(F.coalesce("x", blank))))
    guessed = F.when(F.col("x").isNotNull(), F.col("prediction"))
    origin = F.when(F.col("given").isNotNull(), "given").when(guessed.isNotNull(), "predicted").otherwise("unknown")
    return one.select("song_id", F.coalesce("given", guessed).alias("year"), origin.alias("origin"))


# ------------------------------------------------------------ metrics

def auc_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of avg01 as a score for the era label over the valid rows."""
    rows = valid_songs(songs(spark, folder)).select(F.col("avg01"), labels.era_label("year").alias("label"))
    return metrics.exact_auc(rows, "avg01", "label")


def auc_binned_approx(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of avg01 for the era label from at most 1000 score bins."""
    rows = valid_songs(songs(spark, folder)).select(F.col("avg01"), labels.era_label("year").alias("label"))
    return metrics.binned_auc(rows, "avg01", "label", 1000)


def rmse_exact(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of a ridge fit of year (lambda 0.01) on all valid rows, scored on the same rows."""
    prepared = year_prepared(spark, folder)
    model = linear.ridge(0.01).fit(prepared)
    scored = model.transform(prepared)
    return written(metrics.rmse_by(scored, "label", "prediction").select("n_rows", "rmse"), prepared)


def train_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """The training-side ridge model's RMSE on both sides of the split."""
    prepared = year_prepared(spark, folder)
    scored = fit_year_ridge(prepared).transform(prepared)
    return written(metrics.rmse_by(scored, "label", "prediction", ["split"]), prepared)


def ridge_error_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE and bias of the ridge year model per decade of release."""
    prepared = year_prepared(spark, folder)
    scored = fit_year_ridge(prepared).transform(prepared.filter(F.col("split") == "test"))
    err = F.col("prediction") - F.col("label")
    report = scored.groupBy((F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )
    return written(report, prepared)




# ---------------------------------------------------------------- expected results in SQL
# Independent statements of what the simpler jobs return, for DuckDB over the
# raw tables registered under their own names.

_ALL_FEATURES_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in TIMBRE_FEATURES)
_VALID_SONG = f"year IS NOT NULL AND year <> 0 AND {_ALL_FEATURES_PRESENT}"
_DRAW = "(('0x' || substr(md5('{salt}' || CAST(song_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"
_SIDE = f"CASE WHEN {_DRAW.format(salt='11:')} < 0.6 THEN 'train' ELSE 'test' END"
_FOLD = f"CAST(floor({_DRAW.format(salt='11:fold:')} * 3) AS INTEGER)"

ERA_LABEL_SQL = (
    "SELECT song_id, year, CAST(CASE WHEN year IS NULL OR year = 0 THEN NULL WHEN year >= 1965 THEN 1.0 "
    "ELSE 0.0 END AS DOUBLE) AS label FROM song_timbre"
)
YEAR_TARGET_SQL = (
    "SELECT song_id, CAST(CASE WHEN year IS NULL OR year = 0 THEN NULL ELSE year END AS DOUBLE) AS label "
    "FROM song_timbre"
)
ASSEMBLE_TIMBRE_VECTOR_SQL = (
    f"SELECT song_id, CASE WHEN {_ALL_FEATURES_PRESENT} THEN "
    f"[{', '.join(f'CAST({c} AS DOUBLE)' for c in TIMBRE_FEATURES)}] END AS features FROM song_timbre"
)
KEYED_SPLIT_SQL = f"SELECT song_id, {_SIDE} AS split FROM (SELECT DISTINCT song_id FROM song_timbre)"
FOLD_ASSIGN_SQL = (
    f"SELECT song_id, {_FOLD} AS fold FROM (SELECT DISTINCT song_id FROM song_timbre) WHERE {_SIDE} = 'train'"
)
SPLIT_BALANCE_REPORT_SQL = (
    "SELECT split, fold, count(*) AS n_rows, CAST(sum(CASE WHEN year >= 1965 THEN 1 ELSE 0 END) AS BIGINT) "
    "AS positives, (sum(CASE WHEN year >= 1965 THEN 1 ELSE 0 END) = 0 OR "
    "sum(CASE WHEN year >= 1965 THEN 1 ELSE 0 END) = count(*)) AS single_class FROM ("
    f"SELECT year, {_SIDE} AS split, CASE WHEN {_SIDE} = 'train' THEN {_FOLD} END AS fold "
    f"FROM song_timbre WHERE {_VALID_SONG}) GROUP BY split, fold"
)
TIMBRE_COLUMN_STATS_SQL = (
    "SELECT \"column\", count(value) AS n, CAST(count(*) - count(value) AS BIGINT) AS n_null, avg(value) AS mean, "
    "CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev, min(value) AS min, max(value) AS max "
    "FROM (SELECT "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_COLUMNS)
    + " FROM song_timbre) UNPIVOT INCLUDE NULLS (value FOR \"column\" IN ("
    + ", ".join(NUMERIC_COLUMNS) + ")) GROUP BY \"column\""
)
AUC_EXACT_SQL = (
    "WITH s AS (SELECT avg01 AS score, CASE WHEN year >= 1965 THEN 1 ELSE 0 END AS y FROM song_timbre "
    f"WHERE {_VALID_SONG}), "
    "c AS (SELECT score, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY score), "
    "r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    " AS below FROM c) "
    "SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg, "
    "CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc "
    "FROM r"
)
