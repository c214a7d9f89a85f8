"""Linear models trained with Spark ML and applied as plain column expressions.

This keeps scoring inside whole-stage codegen and avoids building a vector for each row.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough regularisation to give constant or duplicate features a unique solution.
_RIDGE = 1e-4


def fit_linear(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a linear regression and return its prediction of ``label``, or 0 if ``df`` is empty."""
    training_df = _build_training_data(df, features, label, weight)
    if training_df.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(regParam=_RIDGE, solver="normal", weightCol="weight").fit(
        training_df
    )
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a logistic regression and return P(``label`` is true), or 0.5 if ``df`` is empty."""
    training_df = _build_training_data(df, features, label, weight)
    if training_df.isEmpty():
        return F.lit(0.5)
    estimator = LogisticRegression(
        regParam=_RIDGE, tol=1e-4, family="binomial", weightCol="weight"
    )
    model = estimator.fit(training_df)
    return 1 / (
        1 + F.exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column | None
) -> DataFrame:
    return df.select(
        array_to_vector(F.array(*(expr.cast("double") for expr in features))).alias(
            "features"
        ),
        label.cast("double").alias("label"),
        (F.lit(1) if weight is None else weight).cast("double").alias("weight"),
    )


def _linear_predictor(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    terms = (feature * float(coef) for feature, coef in zip(features, coefficients))
    return sum(terms, F.lit(float(intercept)))
