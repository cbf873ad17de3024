"""Linear models: logistic regression and ridge (least squares with L2)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession


def logistic(reg_param: float = 0.01, max_iter: int = 10, threshold: float = 0.55, tol: float = 1e-6) -> LogisticRegression:
    """Binary logistic regression, L2 only, intercept and standardised features."""
    return LogisticRegression(maxIter=max_iter, tol=tol, regParam=reg_param, elasticNetParam=0.0, threshold=threshold,
                              fitIntercept=True, standardization=True, family="binomial")


def ridge(reg_param: float = 0.01, max_iter: int = 10) -> LinearRegression:
    """Least squares with an L2 penalty, solved exactly from the normal equations.

    With standardisation the solution satisfies
    (Cov(X) + lambda/sigma_y diag Var(X)) beta = Cov(X, y) on population moments.
    The normal-equation solver sums one d x d Gramian per partition, so it stays
    a single pass however many rows there are.
    """
    return LinearRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0, solver="normal",
                            fitIntercept=True, standardization=True, loss="squaredError")


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel | LinearRegressionModel,
                      names: list[str]) -> DataFrame:
    """(term, coefficient): the intercept, then one row per feature."""
    coefs = model.coefficients.toArray()
    rows = [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")
