"""Gradient-boosted trees and tabular views of a fitted ensemble."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession


def gbt_regressor(step_size: float = 0.1, max_bins: int = 32, max_iter: int = 10, max_depth: int = 3,
                  seed: int = 11) -> GBTRegressor:
    """Squared-loss boosting without subsampling."""
    return GBTRegressor(maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, maxBins=max_bins,
                        subsamplingRate=1.0, lossType="squared", seed=seed)


def gbt_classifier(step_size: float = 0.1, max_bins: int = 32, max_iter: int = 10, max_depth: int = 3,
                   seed: int = 11) -> GBTClassifier:
    """Logistic-loss boosting; P(1) = 1 / (1 + exp(-2F)) for the weighted tree sum F."""
    return GBTClassifier(maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, maxBins=max_bins,
                         subsamplingRate=1.0, lossType="logistic", seed=seed)


def ensemble_table(spark: SparkSession, model: GBTRegressionModel | GBTClassificationModel) -> DataFrame:
    """(tree, weight, depth, n_nodes) for each tree of the ensemble."""
    rows = [(i, float(w), int(t.depth), int(t.numNodes)) for i, (w, t) in enumerate(zip(model.treeWeights, model.trees))]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, n_nodes int")


def _walk(node, tree: int, weight: float, names: list[str], rows: list, node_id: int = 0, depth: int = 0) -> int:
    """Depth-first walk of one fitted tree; returns the next free node id."""
    kind = node.getClass().getSimpleName()
    if kind == "InternalNode":
        sp = node.split()
        feature = int(sp.featureIndex())
        threshold = float(sp.threshold()) if sp.getClass().getSimpleName() == "ContinuousSplit" else None
        left_id = node_id + 1
        next_id = _walk(node.leftChild(), tree, weight, names, rows, left_id, depth + 1)
        right_id = next_id
        next_id = _walk(node.rightChild(), tree, weight, names, rows, right_id, depth + 1)
        rows.append((tree, weight, node_id, depth, False, names[feature], feature, threshold, left_id, right_id,
                     float(node.prediction()), float(node.impurity()), float(node.gain())))
        return next_id
    rows.append((tree, weight, node_id, depth, True, None, None, None, None, None,
                 float(node.prediction()), float(node.impurity()), None))
    return node_id + 1


def node_table(spark: SparkSession, model: GBTRegressionModel | GBTClassificationModel, names: list[str]) -> DataFrame:
    """Every split and leaf of every tree.

    A split sends rows with ``feature <= threshold`` to ``left_node``. Leaf
    ``prediction`` values are the tree outputs that, weighted by ``weight``,
    sum to the ensemble's prediction.
    """
    rows: list = []
    for i, (w, t) in enumerate(zip(model.treeWeights, model.trees)):
        _walk(t._java_obj.rootNode(), i, float(w), names, rows)
    schema = ("tree int, weight double, node int, depth int, is_leaf boolean, feature string, feature_index int, "
              "threshold double, left_node int, right_node int, prediction double, impurity double, gain double")
    return spark.createDataFrame(rows, schema)
