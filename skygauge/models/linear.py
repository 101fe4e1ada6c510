"""Linear models, trained by MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    estimator: Estimator, training_df: DataFrame, features: Sequence[str]
) -> Column:
    """Train on ``features`` and ``label``, and return the linear predictor as a column."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(training_df).select("features", "label"))
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(float(model.intercept)))


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]`` so outliers cannot dominate a fit. Nulls become 0."""
    return F.greatest(F.least(F.zeroifnull(value), F.lit(limit)), F.lit(-limit))
