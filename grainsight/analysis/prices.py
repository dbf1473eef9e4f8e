"""Trends in commodity prices and export restrictions.

``prices`` is always the output of :func:`grainsight.datasets.commodities.extract_monthly_prices`.
Window frames are ranges of calendar months rather than rows, so a missing month never extends a frame.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grainsight.datasets.restrictions import CRISES, CRISIS_YEARS
from grainsight.functions.arithmetic import snap_to_zero
from grainsight.functions.dates import DateLike, as_date
from grainsight.operators.filters import filter_range
from grainsight.operators.latest import latest_per_key

SERIES_KEY = ("path", "commodity")
_SERIES_WINDOW = "PARTITION BY path, commodity ORDER BY month_no"


def trailing_window_sql(max_lag: int, min_lag: int) -> str:
    """Return a per-series SQL window from ``max_lag`` to ``min_lag`` calendar months before the current row."""
    return f"OVER ({_SERIES_WINDOW} RANGE BETWEEN {int(max_lag)} PRECEDING AND {int(min_lag)} PRECEDING)"


def with_returns(prices: DataFrame) -> DataFrame:
    """Add the prior month's price as ``previous`` and the ``log_return``; both are null if that price is missing."""
    with_previous = prices.selectExpr(
        "*", f"max(price) {trailing_window_sql(1, 1)} AS previous"
    )
    return with_previous.selectExpr("*", "ln(price / previous) AS log_return")


def compute_change_since(prices: DataFrame, base_month: DateLike) -> DataFrame:
    """Compare each series' latest and peak prices since ``base_month`` with its price in that month.

    Series with no price in the base month are dropped.
    """
    base_period = as_date(base_month).replace(day=1)
    return (
        filter_range(prices, "period", low=base_period)
        .groupBy(*SERIES_KEY)
        .agg(
            expr(f"max(if(period = DATE '{base_period}', price, NULL)) AS base_price"),
            expr("max(period) AS latest_period"),
            expr("max_by(price, period) AS latest_price"),
            expr("min_by(period, (-price, period)) AS peak_period"),
            expr("max(price) AS peak_price"),
        )
        .filter("base_price IS NOT NULL")
        .selectExpr(
            "*",
            "100 * (latest_price - base_price) / base_price AS change_percent",
            "peak_price >= 2 * base_price AS doubled",
        )
    )


def compute_momentum(prices: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year percentage changes, plus 12-month rolling mean and volatility."""
    changes = prices.selectExpr(
        "*",
        f"max(price) {trailing_window_sql(1, 1)} AS month_ago",
        f"max(price) {trailing_window_sql(12, 12)} AS year_ago",
    ).selectExpr(
        "*",
        "100 * (price - month_ago) / month_ago AS monthly_change",
        "100 * (price - year_ago) / year_ago AS yearly_change",
    )
    metrics = changes.selectExpr(
        *SERIES_KEY,
        "period",
        "price",
        "monthly_change",
        "yearly_change",
        f"avg(price) {trailing_window_sql(11, 0)} AS mean_12m",
        f"stddev_samp(monthly_change) {trailing_window_sql(11, 0)} AS volatility_12m",
    )
    return metrics.withColumns(
        {
            name: snap_to_zero(name)
            for name, dtype in metrics.dtypes
            if dtype == "double"
        }
    )


def detect_price_spikes(
    prices: DataFrame, factor: float, lookback_months: int
) -> DataFrame:
    """Find runs of consecutive months in which the price is at least ``factor`` times its trailing minimum."""
    return (
        prices.selectExpr(
            "*", f"min(price) {trailing_window_sql(lookback_months, 1)} AS recent_low"
        )
        .filter(f"price >= {float(factor)}D * recent_low")
        # Gaps and islands: month_no - row_number() is constant within a run of consecutive months.
        .selectExpr("*", f"month_no - row_number() OVER ({_SERIES_WINDOW}) AS episode")
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            expr("min(period) AS start_period"),
            expr("max(period) AS end_period"),
            expr("int(count(*)) AS months"),
            expr("max(price) AS peak_price"),
        )
        .drop("episode")
    )


def compare_crises(weekly_shares: DataFrame) -> DataFrame:
    """Compute the peak and mean share of trade under export restrictions, per download and crisis.

    The mean covers only the weeks that have data for every crisis.
    """
    deduplicated_weeks = latest_per_key(
        weekly_shares, ["download_id", "week"], ["line_no"]
    )
    stack_args = ", ".join(
        f"{year}, {name}" for year, name in zip(CRISIS_YEARS, CRISES)
    )
    return (
        deduplicated_weeks.selectExpr(
            "download_id",
            "week",
            " AND ".join(f"{name} IS NOT NULL" for name in CRISES) + " AS is_common",
            f"stack({len(CRISES)}, {stack_args}) AS (crisis_year, share)",
        )
        .filter("share IS NOT NULL")
        .groupBy("download_id", "crisis_year")
        .agg(
            expr("int(count(*)) AS weeks"),
            expr("max(share) AS peak_share"),
            expr("min_by(week, (0 - share, week)) AS peak_week"),
            expr("avg(if(is_common, share, NULL)) AS common_mean"),
        )
    )
