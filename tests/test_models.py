"""Model operators against closed forms and NumPy on rows built here."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from mlyard.operators import linear, pca, trees


def test_ridge_one_feature_closed_form(spark):
    df = spark.createDataFrame([(Vectors.dense([float(x)]), 2.0 * x + 1.0) for x in range(4)], ["features", "label"])
    m = linear.ridge(0.1).fit(df)
    assert m.coefficients[0] == pytest.approx(1.914386, abs=1e-6)
    assert m.intercept == pytest.approx(1.128421, abs=1e-6)


def test_ridge_matches_normal_equations(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4)) * [1, 10, 0.1, 3]
    y = x @ [0.5, -0.2, 3.0, 1.0] + rng.normal(size=300)
    df = spark.createDataFrame([(Vectors.dense(r), float(t)) for r, t in zip(x, y)], ["features", "label"])
    lam = 0.01
    m = linear.ridge(lam).fit(df)
    cov = np.cov(x, rowvar=False, bias=True)
    cxy = ((x - x.mean(0)) * (y - y.mean())[:, None]).mean(0)
    beta = np.linalg.solve(cov + lam / y.std() * np.diag(np.diag(cov)), cxy)
    assert np.allclose(m.coefficients.toArray(), beta, rtol=1e-8)
    assert m.intercept == pytest.approx(y.mean() - x.mean(0) @ beta, rel=1e-9)


def test_logistic_probability_law(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] + 0.5 * rng.normal(size=200) > 0).astype(float)
    df = spark.createDataFrame([(Vectors.dense(r), float(t)) for r, t in zip(x, y)], ["features", "label"])
    m = linear.logistic(0.01, 10, 0.2).fit(df)
    p = [r["probability"][1] for r in m.transform(df).collect()]
    expect = 1 / (1 + np.exp(-(x @ m.coefficients.toArray() + m.intercept)))
    assert np.allclose(p, expect, rtol=1e-9)


def test_one_stump_and_tree_dump(spark):
    df = spark.createDataFrame([(Vectors.dense([float(x)]), 2.0 * x + 1.0) for x in range(4)], ["features", "label"])
    m = trees.gbt_regressor(max_iter=1, max_depth=1).fit(df)
    assert [r["prediction"] for r in m.transform(df).collect()] == pytest.approx([2, 2, 6, 6])
    nodes = trees.node_table(spark, m, ["x"]).collect()
    assert sum(r["is_leaf"] for r in nodes) == 2
    split = [r for r in nodes if not r["is_leaf"]][0]
    assert split["feature"] == "x" and 1.0 <= split["threshold"] < 2.0
    ens = trees.ensemble_table(spark, m).collect()
    assert ens[0]["weight"] == 1.0 and ens[0]["n_nodes"] == 3


def test_pca_matches_numpy_with_sign_convention(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 5)) @ rng.normal(size=(5, 5))
    df = spark.createDataFrame([(Vectors.dense(r),) for r in x], ["features"])
    comps = pca.fit_components(df, 2)
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        col = top[:, j] * np.sign(top[np.abs(top[:, j]).argmax(), j])
        assert np.allclose(comps.loadings[:, j], col, atol=1e-8)
        assert comps.loadings[np.abs(comps.loadings[:, j]).argmax(), j] > 0
    assert comps.explained[0] == pytest.approx(np.sort(w)[::-1][0] / w.sum(), rel=1e-8)
    proj = np.array([r["projected"] for r in pca.project(df, comps, as_vector=False).collect()])
    assert np.allclose(proj, x @ comps.loadings, rtol=1e-9, atol=1e-9)
    assert pca.half_width(90) == 45 and pca.half_width(5) == 2


def test_sparse_components_match_dense_pca(spark):
    rng = np.random.default_rng(4)
    dense = np.where(rng.random((80, 12)) < 0.3, rng.random((80, 12)), 0.0)
    dense[:, 7] = 0.0  # a position no row uses
    rows = [([int(i) for i in np.nonzero(r)[0]], [float(v) for v in r[np.nonzero(r)[0]]]) for r in dense]
    df = spark.createDataFrame(rows, "indices array<int>, values array<double>")
    loadings, explained = pca.sparse_components(df, 12, 3)
    w, v = np.linalg.eigh(np.cov(dense, rowvar=False))
    order = np.argsort(w)[::-1]
    for j in range(3):
        col = v[:, order[j]]
        col = col * np.sign(col[np.abs(col).argmax()])
        assert np.allclose(loadings[:, j], col, atol=1e-8)
    assert explained[0] == pytest.approx(w[order[0]] / w.sum(), rel=1e-8)
    proj = np.array([r["projected"] for r in pca.project_sparse(df, loadings).collect()])
    assert np.allclose(proj, dense @ loadings, atol=1e-10)


def test_components_of_rows_too_wide_for_a_covariance_matrix(spark):
    rng = np.random.default_rng(5)
    used = np.sort(rng.choice(30_000, 40, replace=False))
    dense = rng.normal(size=(120, 40)) * np.linspace(3, 0.5, 40)
    df = spark.createDataFrame([(used.tolist(), r.tolist()) for r in dense], "indices array<int>, values array<double>")
    loadings, explained = pca.sparse_components(df, 30_000, 2)
    w, v = np.linalg.eigh(np.cov(dense, rowvar=False))
    assert np.allclose(np.abs(loadings[used]), np.abs(v[:, [-1, -2]]), atol=1e-8)
    assert explained == pytest.approx(w[[-1, -2]] / w.sum(), rel=1e-8)


def test_subspace_iteration_matches_full_decomposition():
    rng = np.random.default_rng(7)
    a = rng.normal(size=(900, 40)) * np.linspace(5, 0.1, 40)
    cov = np.cov(a, rowvar=False)
    big = np.zeros((700, 700))
    big[:40, :40] = cov
    big += np.diag(np.linspace(1e-3, 0, 700))
    w, v = pca.top_eigenpairs(big, 4)
    ww, vv = np.linalg.eigh(big)
    order = np.argsort(ww)[::-1][:4]
    assert np.allclose(w, ww[order], rtol=1e-10)
    for j in range(4):
        assert abs(abs(v[:, j] @ vv[:, order[j]]) - 1.0) < 1e-9


def test_tree_dump_reproduces_predictions(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] + x[:, 1] * x[:, 2] > 0).astype(float)
    df = spark.createDataFrame([(Vectors.dense(r), float(t)) for r, t in zip(x, y)], ["features", "label"])
    model = trees.gbt_regressor(max_iter=4, max_depth=3, seed=11).fit(df)
    nodes = trees.node_table(spark, model, ["a", "b", "c"]).collect()
    by_tree = {}
    for r in nodes:
        by_tree.setdefault(r["tree"], {})[r["node"]] = r

    def walk(tree, row):
        node = by_tree[tree][0]
        while not node["is_leaf"]:
            nxt = node["left_node"] if row[node["feature_index"]] <= node["threshold"] else node["right_node"]
            node = by_tree[tree][nxt]
        return node["weight"] * node["prediction"]

    preds = [r["prediction"] for r in model.transform(df).collect()]
    for row, p in zip(x[:50], preds[:50]):
        assert sum(walk(t, row) for t in by_tree) == pytest.approx(p, abs=1e-9)
