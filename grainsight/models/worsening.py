"""Predict whether the share of an area's population in crisis will increase at its next analysis.

Crisis shares tend to revert to the area's mean and follow the lean season, so the features describe
the previous analysis and the change in season.
"""

from pyspark.sql import DataFrame

from grainsight.models.linear import LinearModel, fit_logistic

_FEATURES = {
    "last_share": "previous_share",
    "last_change": "coalesce(previous_share - share_before, 0D)",
    "above_usual": "previous_share - usual_share",
    "season_sin": "sin(month(to_date) * pi() / 6) - sin(month(previous_date) * pi() / 6)",
    "season_cos": "cos(month(to_date) * pi() / 6) - cos(month(previous_date) * pi() / 6)",
}


def cases(crisis_series: DataFrame) -> DataFrame:
    """Build the ``worsened`` label and features for each analysis after a country's first.

    Features use only the crisis shares of earlier analyses.
    """
    window_sql = "PARTITION BY country ORDER BY to_date"
    return (
        crisis_series.selectExpr(
            "*",
            f"lag(to_date) OVER ({window_sql}) AS previous_date",
            f"lag(crisis_share) OVER ({window_sql}) AS previous_share",
            f"lag(crisis_share, 2) OVER ({window_sql}) AS share_before",
            f"avg(crisis_share) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual_share",
        )
        .filter("previous_date IS NOT NULL")
        .selectExpr(
            "country",
            "to_date",
            "crisis_share > previous_share AS worsened",
            *(f"{feature_sql} AS {name}" for name, feature_sql in _FEATURES.items()),
        )
    )


def train(train_df: DataFrame) -> LinearModel:
    """Fit a logistic regression that predicts ``worsened``."""
    return fit_logistic(train_df, list(_FEATURES), "worsened")


def predict(test_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each row's predicted ``probability`` of worsening."""
    return test_df.select(
        "country", "to_date", "worsened", model.probability().alias("probability")
    )
