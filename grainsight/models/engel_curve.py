"""Engel curves: linear regression of food's share of spending on log total spending."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log, regr_intercept, regr_r2, regr_slope, when

from grainsight.functions.arithmetic import percent_of, has_variance
from grainsight.operators.filters import filter_positive


def fit_engel_curves(spending_df: DataFrame) -> DataFrame:
    """Return the least-squares ``intercept``, ``slope`` and ``r_squared`` per year, or null where undefined."""
    points = filter_positive(spending_df, "total_cons_exp").select(
        "year",
        log("total_cons_exp").alias("x"),
        percent_of("food_exp", "total_cons_exp").alias("y"),
    )
    return points.groupBy("year").agg(
        expr("count(*) AS observations"),
        when(has_variance("x"), regr_intercept("y", "x")).alias("intercept"),
        when(has_variance("x"), regr_slope("y", "x")).alias("slope"),
        when(has_variance("x") & has_variance("y"), regr_r2("y", "x")).alias(
            "r_squared"
        ),
    )
