"""Jobs on broadcast-shot vectors: normalisation, profiles, k-means and mixtures.

Every job reads ``tv_shots`` from the given folder, leaves out malformed
sparse rows (lists of different length, indices not strictly ascending
within 1..4125), keeps one row per shot (copies carry equal features) and
shifts indices to 0-based positions. The clustering jobs store all rows, the
malformed ones in quarantine, in the folder ``store``; see ``operators.quarantine``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.operators import cluster, linear, mixture, pca
from mlyard.operators import shots as shot_ops
from mlyard.operators.holdout import auc_on_unseen_groups
from mlyard.operators.quarantine import checked
from mlyard.session import fresh_path, written
from mlyard.sources.tables import SHOT_WIDTH, read_table, shots
from mlyard.sources.text import checked_shots

SEED = 11
K = 2
KMEANS_ITER = 20
SWEEP = list(range(2, 16))
SWEEP_PARALLELISM = len(SWEEP)
SHOTS_PER_PARTITION = 20_000
PCA_DIMS = 4
HOLDOUT_REG = 0.01


SHOT_FACTS = ["channel_id", "label"]


def _sound(spark: SparkSession, folder: str, store: str | None) -> DataFrame:
    return checked(shots(spark, folder, SHOT_FACTS), shot_ops.shot_problems(), store).rows


def _unit(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Unit-length vectors of the distinct valid shots, with channel and label riding along.

    Every k-means job starts from this same table, so fits (which depend on
    the partitioning) and their assignments agree between jobs.
    """
    sound = _sound(spark, folder, store)
    return in_few_parts(sound, sound.count() // SHOTS_PER_PARTITION + 1).persist()


def in_few_parts(sound: DataFrame, parts: int) -> DataFrame:
    """The unit vectors of distinct shots in ``parts`` partitions.

    Every iteration of a fit starts a task for each partition, so small tables get
    few. The shots are dealt out again instead of coalesced: a coalesced task works
    through many shuffle partitions and keeps a memory page of each until it ends.
    Within a partition they lie as in those, since a fit's start, and with it the
    numbers of its clusters, depends on the order.
    """
    shuffled = int(sound.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.pmod(F.hash("shot_id"), F.lit(shuffled)), "shot_id"]
    one_each = shot_ops.distinct(sound, SHOT_FACTS).repartition(parts, "shot_id").sortWithinPartitions(*order)
    return shot_ops.with_vector(shot_ops.l2_normalized(one_each), SHOT_WIDTH)


# ---------------------------------------------------------------- views

def shots_l2_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid shot's sparse vector scaled to unit Euclidean length (zero vectors unchanged)."""
    prepared = shot_ops.distinct_valid(shots(spark, folder))
    return shot_ops.l2_normalized(prepared).select("shot_id", "indices", "values")


def shots_max_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid shot's sparse vector divided by its largest absolute value."""
    prepared = shot_ops.distinct_valid(shots(spark, folder))
    return shot_ops.max_normalized(prepared).select("shot_id", "indices", "values")


def shots_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature index: shots using it and the sum and maximum of its raw values."""
    return shot_ops.feature_profile(shot_ops.distinct_valid(shots(spark, folder)))


# ---------------------------------------------------------------- k-means

def fit_kmeans(prepared: DataFrame, k: int = K) -> KMeansModel:
    return cluster.kmeans(k, KMEANS_ITER, SEED).fit(prepared)


def shots_kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """k-means (k=2) centres of the unit shot vectors with their cluster sizes."""
    prepared = _unit(spark, folder)
    model = fit_kmeans(prepared)
    assigned = cluster.nearest(prepared, cluster.centres_of(model))
    return written(cluster.centre_table(spark, model, assigned), prepared)


def save_kmeans(spark: SparkSession, folder: str, store: str | None = None) -> tuple[DataFrame, KMeansModel, str]:
    """Fit k-means on the unit shot vectors and save it."""
    prepared = _unit(spark, folder, store)
    model = fit_kmeans(prepared)
    path = fresh_path(spark, "shots-kmeans")
    model.write().save(path)
    return prepared, model, path


def shots_kmeans_save(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fit k-means (k=2, 20 iterations, seed 11), save it, and report size and cost per cluster."""
    prepared, _, path = save_kmeans(spark, folder, store)
    loaded = KMeansModel.load(path)
    assigned = cluster.nearest(prepared, cluster.centres_of(loaded))
    report = cluster.cluster_sizes_and_cost(assigned).select(
        F.col("cluster").cast("int"), F.col("n_rows").cast("bigint"), "cost")
    return written(report, prepared)


def kmeans_from_text(spark: SparkSession, text: str, k: int = K, iterations: int = KMEANS_ITER, seed: int = SEED,
                     store: str | None = None, model_path: str | None = None) -> DataFrame:
    """Cluster the shots of sparse text files: centre, size and cost of each cluster.

    ``text`` holds lines of a shot's id and its ``index:value`` pairs. They are
    parsed once; malformed lines are kept with their text in ``store``. The model
    is saved to ``model_path`` or a new folder.
    """
    prepared = shot_ops.unit_vectors(checked_shots(spark, text, store).rows, SHOT_WIDTH).persist()
    model = cluster.kmeans(k, iterations, seed).fit(prepared)
    model.write().save(model_path or fresh_path(spark, "shots-kmeans"))
    centres = cluster.centres_of(model)
    sizes = cluster.cluster_sizes_and_cost(cluster.nearest(prepared, centres))
    table = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    report = table.join(sizes, "cluster", "left").select(
        "cluster", "centre", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), F.coalesce("cost", F.lit(0.0)).alias("cost"))
    return written(report, prepared)


def assign_with(model: KMeansModel, prepared: DataFrame) -> DataFrame:
    """Cluster from the model's own prediction and the Euclidean distance to that centre."""
    centres = cluster.centres_of(model)
    scored = model.setFeaturesCol("features").setPredictionCol("cluster").transform(prepared)
    dists = F.array(*[cluster.squared_distance("indices", "values", c) for c in centres])
    return scored.withColumn("cluster", F.col("cluster").cast("int")).withColumn(
        "distance", F.sqrt(F.element_at(dists, F.col("cluster") + 1)))


def kmeans_reload_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save k-means, load it back and assign every shot with the loaded model."""
    prepared, _, path = save_kmeans(spark, folder)
    return written(assign_with(KMeansModel.load(path), prepared).select("shot_id", "cluster", "distance"), prepared)


def kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster cost of k-means for every k from 2 to 15 on the same cached vectors."""
    prepared = _unit(spark, folder)
    prepared.count()

    # Independent fits over one cached table; concurrent jobs overlap their
    # per-iteration scheduling latency, as tuning does for grid candidates.
    with ThreadPoolExecutor(max_workers=SWEEP_PARALLELISM) as pool:
        centres = list(pool.map(lambda k: cluster.centres_of(fit_kmeans(prepared, k)), SWEEP))
    rows = list(zip(SWEEP, cluster.costs(prepared, centres)))
    prepared.unpersist()
    return spark.createDataFrame(rows, "k int, cost double")


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of the unit shots against two given centres: the mean commercial and other shot."""
    prepared = shot_ops.l2_normalized(shot_ops.distinct_valid(shots(spark, folder, ["label"]), SHOT_WIDTH, ["label"]))
    prepared = prepared.persist()
    means = cluster.label_mean_centres(prepared, SHOT_WIDTH)
    names = list(means)
    assigned = cluster.nearest(prepared, [means[n] for n in names])
    label_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("cluster") + 1)
    report = assigned.groupBy(label_of.alias("centre")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("sq_dist").alias("cost"))
    return written(report, prepared)


def cluster_channel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Reloaded k-means clusters crossed with broadcasting channel: counts and commercial share."""
    prepared, _, path = save_kmeans(spark, folder)
    assigned = assign_with(KMeansModel.load(path), prepared).select("cluster", "channel_id", "label")
    channels = read_table(spark, folder, "tv_channels", ["channel_id", "code"])
    # Channel and label travel with each shot, so the only join is with the
    # channel dimension, which the planner broadcasts by its size.
    joined = assigned.join(channels, "channel_id", "left")
    report = joined.groupBy("cluster", "code").agg(
        F.count(F.lit(1)).alias("n_shots"),
        F.avg(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0)).alias("commercial_share"),
    )
    return written(report, prepared)


# ---------------------------------------------------------------- commercials

def commercial_channel_holdout(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """How well commercials are told from other shots on a channel that the model never saw.

    For each channel, a logistic regression on the unit shot vectors of all
    other channels, run until it converges, scores the shots of this one.
    """
    one_each = shot_ops.distinct(_sound(spark, folder, store), SHOT_FACTS).where("channel_id IS NOT NULL")
    rows = shot_ops.with_vector(shot_ops.l2_normalized(one_each), SHOT_WIDTH)
    rows = rows.withColumn("label", F.when(F.col("label") == 1.0, 1.0).otherwise(0.0))
    model = linear.logistic(HOLDOUT_REG, max_iter=500, tol=1e-10)
    return auc_on_unseen_groups(rows, "channel_id", model).withColumnRenamed("n_positive", "n_commercial")


# ---------------------------------------------------------------- mixtures

def save_mixture(spark: SparkSession, folder: str, store: str | None = None) -> tuple[DataFrame, mixture.Components, str]:
    """Fit the two-component full-covariance mixture (100 iterations at most, tolerance 0.01) and save it."""
    one_each = shot_ops.distinct(_sound(spark, folder, store))
    rows = shot_ops.l2_normalized(one_each).withColumnRenamed("shot_id", "key").persist()
    comp, _, _ = mixture.fit(spark, rows, SHOT_WIDTH, K, 100, 0.01, SEED)
    path = fresh_path(spark, "shots-mixture")
    mixture.save(spark, comp, path)
    return rows, comp, path


def shots_gmm_save(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Two-component full-covariance mixture of the unit shots, saved; weight and mean per component."""
    prepared, comp, _ = save_mixture(spark, folder, store)
    prepared.unpersist()
    rows = [(c, float(comp.weights[c]), comp.full_mean(c).tolist()) for c in range(comp.k)]
    return spark.createDataFrame(rows, "component int, weight double, mean array<double>")


def gmm_reload_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the mixture, load it back and give each shot its memberships."""
    rows, _, path = save_mixture(spark, folder)
    scored = mixture.memberships(spark, rows, mixture.load(spark, path))
    return written(scored.select(F.col("key").alias("shot_id"), "component", "probability"), rows)


def _pca_mixture(spark: SparkSession, folder: str):
    prepared = _unit(spark, folder)
    loadings, _ = pca.sparse_components(prepared, SHOT_WIDTH, PCA_DIMS)
    projected = pca.project_sparse(prepared, loadings).withColumn("reduced", array_to_vector("projected")).persist()
    projected.count()
    prepared.unpersist()
    cluster.check_mixture_memory(spark, PCA_DIMS, K)
    model = cluster.gaussian_mixture(K, 100, 0.01, SEED).setFeaturesCol("reduced").fit(projected)
    return projected, model


def shots_pca_gmm(spark: SparkSession, folder: str) -> DataFrame:
    """Unit shots reduced to 4 principal components, then a two-component mixture."""
    projected, model = _pca_mixture(spark, folder)
    members = cluster.mixture_memberships(model, projected, "reduced")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n_rows"))
    weights = spark.createDataFrame([(i, float(w)) for i, w in enumerate(model.weights)], "component int, weight double")
    report = weights.join(sizes, "component", "left").select(
        "component", "weight", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    return written(report, projected)


def gmm_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, mean and covariance entries of the 4-dimensional mixture's components."""
    projected, model = _pca_mixture(spark, folder)
    projected.unpersist()
    return cluster.component_table(spark, model)


# ---------------------------------------------------------------- expected results in SQL
# Independent statements of what the simpler jobs return, for DuckDB over the
# raw tables registered under their own names.

WELL_FORMED_SQL = (
    "len(idx) = len(val) AND (len(idx) = 0 OR (list_min(idx) >= 1 AND list_max(idx) <= 4125 "
    "AND list_sort(list_distinct(idx)) = idx))"
)
_DISTINCT_VALID = f"(SELECT DISTINCT shot_id, idx, val FROM tv_shots WHERE {WELL_FORMED_SQL})"
_NORM = "sqrt(list_sum(list_transform(val, lambda x: x * x)))"
_MAXABS = "list_max(list_transform(val, lambda x: abs(x)))"

SHOTS_L2_NORMALIZE_SQL = (
    "SELECT shot_id, list_transform(idx, lambda x: x - 1) AS indices, "
    f"CASE WHEN len(val) > 0 AND {_NORM} > 0 THEN list_transform(val, lambda x: x / {_NORM}) ELSE val END AS \"values\" "
    f"FROM {_DISTINCT_VALID}"
)
SHOTS_MAX_NORMALIZE_SQL = (
    "SELECT shot_id, list_transform(idx, lambda x: x - 1) AS indices, "
    f"CASE WHEN len(val) > 0 AND {_MAXABS} > 0 THEN list_transform(val, lambda x: x / {_MAXABS}) ELSE val END "
    f"AS \"values\" FROM {_DISTINCT_VALID}"
)
SHOTS_FEATURE_PROFILE_SQL = (
    "SELECT CAST(i - 1 AS INTEGER) AS \"index\", count(*) AS n_shots, sum(v) AS total, max(v) AS max FROM "
    f"(SELECT unnest(idx) AS i, unnest(val) AS v FROM {_DISTINCT_VALID}) GROUP BY i"
)
READ_SHOTS_LIBSVM_SQL = (
    "SELECT label, CAST(4125 AS INTEGER) AS size, list_transform(idx, lambda x: x - 1) AS indices, val AS \"values\" "
    f"FROM tv_shots WHERE {WELL_FORMED_SQL}"
)
INGEST_SHOTS_STREAM_SQL = (
    "SELECT shot_id, channel_id, aired_at, received_at, label, list_transform(idx, lambda x: x - 1) AS indices, "
    f"val AS \"values\" FROM (SELECT DISTINCT ON (shot_id) * FROM tv_shots WHERE {WELL_FORMED_SQL} "
    "ORDER BY shot_id, received_at)"
)
KMEANS_COST_SQL = (
    f"WITH v AS (SELECT DISTINCT shot_id, label, idx, val FROM tv_shots WHERE {WELL_FORMED_SQL}), "
    f"u AS (SELECT shot_id, label, idx, CASE WHEN len(val) > 0 AND {_NORM} > 0 "
    f"THEN list_transform(val, lambda x: x / {_NORM}) ELSE val END AS val FROM v), "
    "e AS (SELECT shot_id, label, unnest(idx) AS i, unnest(val) AS x FROM u), "
    "n AS (SELECT label, count(*) AS n FROM u GROUP BY label), "
    "c AS (SELECT e.label, i, sum(x) / max(n.n) AS m FROM e JOIN n ON e.label = n.label GROUP BY e.label, i), "
    "cc AS (SELECT label, sum(m * m) AS cc FROM c GROUP BY label), "
    "d AS (SELECT e.shot_id, c.label AS cl, sum(e.x * c.m) AS dot FROM e JOIN c ON e.i = c.i GROUP BY e.shot_id, c.label), "
    "xx AS (SELECT shot_id, coalesce(list_sum(list_transform(val, lambda x: x * x)), 0.0) AS xx FROM u), "
    "dist AS (SELECT xx.shot_id, "
    "greatest(xx.xx - 2 * coalesce((SELECT dot FROM d WHERE d.shot_id = xx.shot_id AND d.cl = 1.0), 0.0) "
    "+ coalesce((SELECT cc FROM cc WHERE label = 1.0), 0.0), 0.0) AS dc, "
    "greatest(xx.xx - 2 * coalesce((SELECT dot FROM d WHERE d.shot_id = xx.shot_id AND d.cl = -1.0), 0.0) "
    "+ coalesce((SELECT cc FROM cc WHERE label = -1.0), 0.0), 0.0) AS dother FROM xx) "
    "SELECT CASE WHEN dc <= dother THEN 'commercial' ELSE 'other' END AS centre, count(*) AS n_rows, "
    "sum(CASE WHEN dc <= dother THEN dc ELSE dother END) AS cost FROM dist GROUP BY 1"
)
