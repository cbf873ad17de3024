"""Cross-validated grid search over keyed folds.

Folds come from a column derived from the row key, so copies of one key
never sit on both sides of a fold and reruns choose the same folds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator, RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame


@dataclass
class Tuned:
    model: CrossValidatorModel
    candidates: list[dict]
    metrics: list[float]
    best_index: int

    @property
    def best(self):
        return self.model.bestModel


def auc_evaluator() -> BinaryClassificationEvaluator:
    """Exact AUC from the raw score (no down-sampling of the curve)."""
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC", numBins=0)


def rmse_evaluator() -> RegressionEvaluator:
    return RegressionEvaluator(predictionCol="prediction", labelCol="label", metricName="rmse")


def grid_search(estimator: Estimator, grid: list[dict], evaluator: Evaluator, train: DataFrame,
                fold_col: str = "fold", n_folds: int = 3, parallelism: int | None = None, seed: int = 11) -> Tuned:
    """Score every candidate on the folds, refit the best on all of ``train``.

    Candidates of one fold are fitted concurrently (up to four at a time by
    default). Ties go to the first candidate in grid order.
    """
    parallelism = parallelism or max(1, min(4, len(grid)))
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, numFolds=n_folds,
                        foldCol=fold_col, parallelism=parallelism, seed=seed)
    model = cv.fit(train)
    metrics = list(model.avgMetrics)
    larger = evaluator.isLargerBetter()
    best = 0
    for i, m in enumerate(metrics):
        if (m > metrics[best]) if larger else (m < metrics[best]):
            best = i
    candidates = [{p.name: v for p, v in pm.items()} for pm in grid]
    return Tuned(model=model, candidates=candidates, metrics=metrics, best_index=best)
