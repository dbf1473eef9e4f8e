"""Nowcast the current value of a percentage that was last observed years ago.

The model is trained on historical cutoffs: using only the observations available at each cutoff, it
learns to predict how much the value changes over the same forecast horizon.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, greatest, least, lit

from grainsight.datasets.indicators import unpivot_non_null_values, average_duplicates
from grainsight.functions.names import column
from grainsight.models.linear import LinearModel, fit_least_squares

_TRAINING_CUTOFFS = 3

# Shrinkage strength: an area's own trend gets half the weight when the sum of squared deviations of its
# observed years equals this value. The remaining weight goes to a trend common to all areas.
_TREND_PRIOR = 10

_FEATURES = {
    "years_stale": "target_year - last_year",
    "pull_to_mean": "mean_value - baseline",
    "own_trend": f"sxy / (sxx + {_TREND_PRIOR}) * (target_year - mean_year)",
    "common_trend": f"{_TREND_PRIOR} / (sxx + {_TREND_PRIOR}) * (target_year - mean_year)",
}


def build_features(
    series_df: DataFrame, last_known_year: int, target_year: int
) -> DataFrame:
    """Return one row per area and cutoff, with features computed from observations up to that cutoff.

    Rows marked ``is_training`` use only data up to and including ``last_known_year``, even for the outcome.
    The remaining rows are the inputs for predicting ``target_year``.
    """
    horizon = target_year - last_known_year
    if horizon < 1:
        raise ValueError("The target year must lie after the last known year.")
    cutoffs = [
        last_known_year,
        *(last_known_year - horizon - i for i in range(_TRAINING_CUTOFFS)),
    ]
    aggregations = {
        "baseline": "max_by(value, known_year)",
        "actual": f"max(if(year = cutoff + {horizon}, value, NULL))",
        "last_year": "max(known_year)",
        "mean_year": "avg(known_year)",
        "mean_value": "regr_avgy(value, known_year)",
        "sxx": "regr_sxx(value, known_year)",
        "sxy": "regr_sxy(value, known_year)",
    }
    return (
        unpivot_non_null_values(
            average_duplicates(series_df, ["iso_code"]), ["iso_code"]
        )
        .withColumn("cutoff", explode(lit(cutoffs)))
        .selectExpr("*", "if(year <= cutoff, year, NULL) AS known_year")
        .groupBy("iso_code", "cutoff")
        .agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregations.items()))
        .filter("baseline IS NOT NULL")
        .selectExpr("*", f"cutoff + {horizon} AS target_year")
        .selectExpr(
            "iso_code",
            "baseline",
            "actual",
            f"cutoff < {last_known_year} AS is_training",
            *(f"double({feature}) AS {name}" for name, feature in _FEATURES.items()),
        )
    )


def train(features_df: DataFrame) -> LinearModel:
    """Fit a model of the change since the last observed value, using the training rows."""
    train_df = features_df.filter("is_training AND actual IS NOT NULL").selectExpr(
        "*", "actual - baseline AS change"
    )
    return fit_least_squares(train_df, list(_FEATURES), "change")


def predict(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each area's ``predicted`` percentage for the target year, clamped to [0, 100]."""
    predicted = least(
        greatest(column("baseline") + model.score(), lit(0.0)), lit(100.0)
    )
    return features_df.filter("NOT is_training").select(
        "iso_code", "baseline", "actual", predicted.alias("predicted")
    )
