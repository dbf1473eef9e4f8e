"""Forecast next month's price with an autoregression on log returns, pooled over all markets and commodities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, greatest, least, lit

from grainsight.analysis.prices import SERIES_KEY, trailing_window_sql, with_returns
from grainsight.functions.names import column
from grainsight.models.linear import LinearModel, fit_least_squares

_LAGS = {"return_1": 1, "return_2": 2, "return_3": 3}

MAX_LOG_RETURN = 0.5


def cases(prices: DataFrame, max_log_return: float = MAX_LOG_RETURN) -> DataFrame:
    """Build one feature row per month that has a price (``actual``) and a prior-month price (``baseline``).

    Features are lagged returns only, with missing values filled with zero. Log returns are clipped to
    plus or minus ``max_log_return`` so that outliers, such as a misplaced decimal point, do not distort
    the fit or subsequent forecasts.
    """
    clipped_return = _clip_return(column("log_return"), max_log_return)
    returns_df = (
        with_returns(prices)
        .filter("previous IS NOT NULL")
        .withColumn("move", clipped_return)
    )
    features = (
        f"coalesce(max(move) {trailing_window_sql(lag, lag)}, 0D) AS {name}"
        for name, lag in _LAGS.items()
    )
    return returns_df.selectExpr(
        *SERIES_KEY,
        "period",
        "price AS actual",
        "previous AS baseline",
        "move",
        *features,
    )


def train(train_df: DataFrame) -> LinearModel:
    """Fit a least-squares regression of the monthly log return on its lags."""
    return fit_least_squares(train_df, list(_LAGS), "move")


def predict(
    test_df: DataFrame, model: LinearModel, max_log_return: float = MAX_LOG_RETURN
) -> DataFrame:
    """Return each row's ``forecast`` price, clipping the predicted log return to plus or minus ``max_log_return``."""
    forecast = column("baseline") * exp(_clip_return(model.score(), max_log_return))
    return test_df.select(
        *SERIES_KEY, "period", "actual", "baseline", forecast.alias("forecast")
    )


def _clip_return(log_return: Column, max_log_return: float) -> Column:
    return least(greatest(log_return, lit(-max_log_return)), lit(max_log_return))
