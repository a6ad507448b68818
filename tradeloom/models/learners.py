"""Fit Spark ML linear models on plain columns. Training data must hold the target in `label`."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough L2 regularization to keep the solution unique and finite with collinear features.
_RIDGE_PENALTY = 1e-4


def fit_linear_regression(
    train_df: DataFrame, feature_cols: Sequence[str], default: Column
) -> Column:
    """Fit a linear regression and return its prediction column, or `default` for empty input."""
    if train_df.isEmpty():
        return default
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        _assemble_features(train_df, feature_cols)
    )
    return _linear_predictor(model, feature_cols)


def fit_logistic_regression(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a logistic regression on a boolean label and return its probability column.

    Falls back to Laplace's rule of succession if the training data is empty or has only one class.
    """
    count, positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(
        _assemble_features(train_df, feature_cols)
    )
    return 1 / (1 + F.exp(-_linear_predictor(model, feature_cols)))


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    return assembled.select("features", F.col("label").cast("double"))


def _linear_predictor(model, feature_cols: Sequence[str]) -> Column:
    terms = [
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, feature_cols)
    ]
    return sum(terms, F.lit(model.intercept))
