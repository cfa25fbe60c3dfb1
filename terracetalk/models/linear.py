"""Linear models that are fitted with Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small L2 penalty keeps the weights finite when a feature perfectly separates the classes.
REGULARISATION = 1e-4


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric or boolean columns into a Spark ML ``features`` vector, with nulls as 0."""
    return array_to_vector(F.array(*map(_to_double_or_zero, features))).alias(
        "features"
    )


def weighted_sum(
    features: Sequence[Column], weights: Sequence[float], bias: float = 0.0
) -> Column:
    """Build a native expression for a fitted linear model, so scoring benefits from codegen."""
    terms = (
        _to_double_or_zero(x) * float(weight)
        for x, weight in zip(features, weights, strict=True)
    )
    return sum(terms, start=F.lit(bias))


def fit_probability(
    training: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression on boolean ``label_col`` and return its probability expression.

    Falls back to the Laplace-smoothed base rate if either class is missing from the training data.
    """
    row_count, positive_count = training.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    examples = training.select(
        feature_vector(features), F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(examples)
    return 1 / (
        1
        + F.exp(-weighted_sum(features, model.coefficients.toArray(), model.intercept))
    )


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))
