"""Linear and logistic regression, fitted by MLlib and applied as plain column expressions."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, create_map, exp, lit

from grainsight.functions.names import column

logger = logging.getLogger(__name__)

_SCHEMA = "intercept double, weights map<string, double>"
_RIDGE_PENALTY = 1e-4

# The last digits of a distributed sum depend on task completion order. Rounding the coefficients
# keeps predictions reproducible across runs.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        return sum(
            (column(name) * weight for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert :meth:`score` from log-odds to a probability."""
        return 1 / (1 + exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite ``path`` with the model as one line of JSON."""
        weights = create_map(
            *(lit(part) for entry in self.weights.items() for part in entry)
        )
        model_df = spark.range(0, 1, 1, 1).select(
            lit(self.intercept).alias("intercept"), weights.alias("weights")
        )
        model_df.write.json(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        return cls(*spark.read.json(str(path), _SCHEMA).first())


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ``label`` on the features. Without any case there is a warning, and the model gives zero."""
    if train_df.isEmpty():
        logger.warning(
            "There is no case to learn %s from; the model gives zero.", label
        )
        return LinearModel()
    return _fit(
        LinearRegression(labelCol=label, regParam=_RIDGE_PENALTY, solver="normal"),
        train_df,
        features,
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic model of a boolean ``label``. If a class is missing, warn and predict the smoothed base rate."""
    positive, negative = train_df.agg(count_if(label), count_if(~column(label))).first()
    if not positive or not negative:
        logger.warning(
            "%s is true in %d cases and false in %d; the model gives a constant.",
            label,
            positive,
            negative,
        )
        return LinearModel(math.log((positive + 1) / (negative + 1)))
    numeric_df = train_df.withColumn(label, column(label).cast("double"))
    return _fit(
        LogisticRegression(labelCol=label, regParam=_RIDGE_PENALTY, tol=1e-4),
        numeric_df,
        features,
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
) -> LinearModel:
    fitted = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    )
    weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(features, fitted.coefficients)
    }
    return LinearModel(round(fitted.intercept, _DECIMALS), weights)
