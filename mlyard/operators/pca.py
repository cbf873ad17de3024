"""Principal components with a fixed sign convention.

``pyspark.ml.feature.PCA`` sums the covariance on the executors and
decomposes the small d x d matrix on the driver. Eigenvector signs are
arbitrary, so every component is flipped to make its largest-magnitude
loading positive; projections apply the same flips inside the plan.
The projection is x . W on the raw vector: the mean is not subtracted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Components:
    """Fitted components: ``loadings`` is d x k, column j is component j + 1."""

    model: PCAModel
    loadings: np.ndarray
    explained: np.ndarray
    signs: np.ndarray

    @property
    def k(self) -> int:
        return self.loadings.shape[1]


def half_width(n_features: int) -> int:
    """The default number of components: half the width, rounded down."""
    return n_features // 2


def fit_components(df: DataFrame, k: int, features: str = "features") -> Components:
    model = PCA(k=k, inputCol=features, outputCol="_pca").fit(df.select(features))
    pc = model.pc.toArray()
    pick = np.abs(pc).argmax(axis=0)
    signs = np.where(pc[pick, np.arange(pc.shape[1])] < 0, -1.0, 1.0)
    return Components(model=model, loadings=pc * signs, explained=model.explainedVariance.toArray(), signs=signs)


def loadings_table(spark: SparkSession, comps: Components, names: list[str]) -> DataFrame:
    """(component, feature, loading, explained): k x d rows built from the model."""
    rows = [
        (j + 1, names[i], float(comps.loadings[i, j]), float(comps.explained[j]))
        for j in range(comps.k)
        for i in range(len(names))
    ]
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained double")


def project(df: DataFrame, comps: Components, features: str = "features", output: str = "projected",
            as_vector: bool = True) -> DataFrame:
    """Replace nothing; add ``output`` = x . W with the sign convention applied."""
    raw = comps.model.setInputCol(features).setOutputCol("_pca_raw").transform(df)
    signs = F.array(*[F.lit(float(s)) for s in comps.signs])
    flipped = F.transform(vector_to_array("_pca_raw"), lambda x, i: x * F.element_at(signs, i + 1))
    out = raw.withColumn(output, array_to_vector(flipped) if as_vector else flipped)
    return out.drop("_pca_raw")


#: Rows whose entries are multiplied at once.
PRODUCT_ROWS = 1024
#: Directions that are followed beside the wanted ones, so that those settle sooner.
SPARE_DIRECTIONS = 16


def _gramian_product(rows: DataFrame, block: np.ndarray) -> np.ndarray:
    """X'(X B) for the sparse rows X and a small dense block B, in one pass over the rows."""
    width, columns = block.shape
    names = [f"c{j}" for j in range(columns)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, columns))
        for batch in batches:
            for at in range(0, len(batch), PRODUCT_ROWS):
                part = batch.slice(at, PRODUCT_ROWS)
                position, value = part.column(0).flatten().to_numpy(), part.column(1).flatten().to_numpy()[:, None]
                if not len(position):
                    continue
                row = pc.list_parent_indices(part.column(0)).to_numpy()
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                dots = np.add.reduceat(block[position] * value, starts, axis=0)
                shares = np.repeat(dots, np.diff(starts, append=len(row)), axis=0) * value
                order = np.argsort(position, kind="stable")
                firsts = np.flatnonzero(np.diff(position[order], prepend=-1))
                total[position[order][firsts]] += np.add.reduceat(shares[order], firsts, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), *map(pa.array, total.T)], ["position", *names])

    schema = ", ".join(["position int", *[f"{c} double" for c in names]])
    sums = rows.mapInArrow(add_up, schema).groupBy("position").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    out = np.zeros((width, columns))
    out[sums["position"].to_numpy()] = sums[names].to_numpy()
    return out


def sparse_components(prepared: DataFrame, width: int, k: int,
                      indices: str = "indices", values: str = "values") -> tuple[np.ndarray, np.ndarray]:
    """Top-k principal axes of sparse rows as (d x k loadings, explained ratios).

    The width x width covariance is never built. The search for its top axes only
    needs its products with a few directions at a time, and each of those is one
    pass over the rows, so cache them. Tasks and driver hold width x (k + 16) sums.
    """
    rows = prepared.select(F.col(indices).alias("indices"), F.col(values).alias("values"))
    entry = F.explode(F.arrays_zip("indices", "values")).alias("e")
    sums = rows.select(entry).groupBy("e.indices").agg(
        F.sum("e.values").alias("s"), F.sum(F.col("e.values") * F.col("e.values")).alias("q")).orderBy("indices").toPandas()
    loadings, explained = np.zeros((width, k)), np.zeros(k)
    active = sums["indices"].to_numpy(dtype=int)
    if not len(active):
        return loadings, explained
    n = rows.count()
    mean = np.zeros(width)
    mean[active] = sums["s"] / n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        wide = np.zeros((width, block.shape[1]))
        wide[active] = block
        product = _gramian_product(rows, wide) - n * np.outer(mean, mean @ wide)
        return product[active] / max(n - 1, 1)

    w, v = _top_of(covariance_times, len(active), k)
    total = float(sums["q"].sum() - n * (mean @ mean)) / max(n - 1, 1) or 1.0
    kk = len(w)
    loadings[active, :kk] = v
    pick = np.abs(loadings).argmax(axis=0)
    signs = np.where(loadings[pick, np.arange(k)] < 0, -1.0, 1.0)
    explained[:kk] = np.clip(w, 0, None) / total
    return loadings * signs, explained


def top_eigenpairs(cov: np.ndarray, k: int, tol: float = 1e-12, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Largest ``k`` eigenpairs of a symmetric PSD matrix, in decreasing order."""
    return _top_of(lambda block: cov @ block, len(cov), k, tol, seed)


def _top_of(times: Callable[[np.ndarray], np.ndarray], m: int, k: int, tol: float = 1e-12,
            seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The same for an m x m matrix that is only known by its products with blocks of columns.

    Block Lanczos: every product adds new directions to an orthonormal basis, and the
    best pairs within the basis are taken, until every wanted residual is below ``tol``
    times the largest eigenvalue or the basis holds all that the matrix can reach.
    """
    k = min(k, m)
    basis, products = np.zeros((m, 0)), np.zeros((m, 0))
    new, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((m, min(m, k + SPARE_DIRECTIONS))))
    while True:
        product = times(new)
        basis, products = np.hstack([basis, new]), np.hstack([products, product])
        small = basis.T @ products
        w, u = np.linalg.eigh((small + small.T) / 2)
        w, u = w[::-1][:k], u[:, ::-1][:, :k]
        vectors = basis @ u
        scale = max(abs(w[0]), 1e-300)
        if (np.linalg.norm(products @ u - vectors * w, axis=0) <= tol * scale).all():
            return w, vectors
        for _ in range(2):  # once leaves rounding errors along the basis
            product = product - basis @ (basis.T @ product)
        left, size, _ = np.linalg.svd(product, full_matrices=False)
        new = left[:, size > tol * scale][:, : m - basis.shape[1]]
        new, _ = np.linalg.qr(new - basis @ (basis.T @ new))
        if not new.shape[1]:
            return w, vectors


def project_sparse(prepared: DataFrame, loadings: np.ndarray, output: str = "projected",
                   indices: str = "indices", values: str = "values") -> DataFrame:
    """x . W for sparse rows, W held as k literal columns of length d."""
    from mlyard.functions.sparse import dot_dense

    cols = [dot_dense(indices, values, loadings[:, j].tolist()) for j in range(loadings.shape[1])]
    return prepared.withColumn(output, F.array(*cols))
