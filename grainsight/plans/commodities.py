"""Jobs for monthly commodity prices and price indices by market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grainsight.analysis import prices
from grainsight.analysis.comovement import find_comovement_groups
from grainsight.datasets import commodities as markets
from grainsight.functions.dates import DateLike, as_date
from grainsight.operators.filters import filter_range
from grainsight.operators.grids import filter_sheets, find_sheets_with_wrong_width
from grainsight.runtime import folder_or_new
from grainsight.sources.sinks import report_rejects, write_csv
from grainsight.sources.tables import read_table

PRICES_OUTPUT = "food_commodity_chart"

# Default chart parameters.
CHART_START = "2010-01-01"
CHART_COMMODITIES = ("Palm oil", "Sunflower oil", "Maize", "Wheat")
CHART_INDICES = (
    "Agriculture",
    "Food",
    "Oils & Meals",
    "Grains",
    "Other Food",
    "Fertilizers",
)


def commodity_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    header_row: int = markets.PRICES_HEADER_ROW,
    first_data_row: int = markets.PRICES_FIRST_DATA_ROW,
) -> DataFrame:
    """Unpivot all price sheets, regardless of their columns, into a long table by market, month and commodity."""
    return markets.unpivot_price_sheets(
        read_table(spark, data_dir, "sheet_rows"), header_row, first_data_row
    )


def commodity_indices(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return all monthly indices for each market.

    Columns are mapped by position, so sheets with an unexpected column count are reported as rejects.
    """
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    invalid_sheets_df = find_sheets_with_wrong_width(
        filter_sheets(sheet_rows_df, markets.INDICES_SHEET), len(markets.INDICES) + 1
    )
    report_rejects(invalid_sheets_df, folder_or_new(spark, output_dir), "index_sheets")
    return markets.build_index_table(sheet_rows_df)


def commodity_price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    commodities: Sequence[str] = CHART_COMMODITIES,
    start_date: DateLike = CHART_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Monthly prices of the chosen commodities in every market. Writes ``food_commodity_chart``."""
    prices_df = markets.build_price_table(
        read_table(spark, data_dir, "sheet_rows"), commodities
    )
    report_df = filter_range(prices_df, "period", low=as_date(start_date)).selectExpr(
        "*", "period AS date_popup"
    )
    labels = markets.get_price_columns(commodities)
    write_csv(
        report_df,
        f"{folder_or_new(spark, output_dir)}/{PRICES_OUTPUT}",
        headers={name: labels.get(name, name) for name in report_df.columns},
        order_by=["path", "period"],
    )
    return report_df


def commodity_index_history(
    spark: SparkSession,
    data_dir: str,
    *,
    indices: Sequence[str] = CHART_INDICES,
    start_date: DateLike = CHART_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the selected monthly indices by market and write them to ``index_chart``."""
    indices_df = markets.build_index_table(
        read_table(spark, data_dir, "sheet_rows"), indices
    ).drop("row_idx")
    report_df = filter_range(indices_df, "period", low=as_date(start_date))
    labels = {name: label for label, name in markets.INDICES.items()}
    write_csv(
        report_df,
        f"{folder_or_new(spark, output_dir)}/index_chart",
        headers={name: labels.get(name, name) for name in report_df.columns},
        order_by=["path", "period"],
    )
    return report_df


def price_change_since_baseline(
    spark: SparkSession, data_dir: str, *, base_month: DateLike = "2020-03-01"
) -> DataFrame:
    """Compute each price's change since ``base_month``, which defaults to the start of the pandemic."""
    return prices.compute_change_since(
        markets.extract_monthly_prices(read_table(spark, data_dir, "sheet_rows")),
        base_month,
    )


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly price changes and 12-month volatility for each market and commodity."""
    return prices.compute_momentum(
        markets.extract_monthly_prices(read_table(spark, data_dir, "sheet_rows"))
    )


def price_spike_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = 2.0,
    lookback_months: int = 24,
) -> DataFrame:
    """Find runs of months in which a price was at least ``factor`` times its minimum over the lookback window."""
    monthly_prices_df = markets.extract_monthly_prices(
        read_table(spark, data_dir, "sheet_rows")
    )
    return prices.detect_price_spikes(monthly_prices_df, factor, lookback_months)


def commodity_comovement_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_correlation: float = 0.7,
    min_months: int = 24,
) -> DataFrame:
    """Group each market's commodities into connected components, linked by correlated price changes."""
    return find_comovement_groups(
        read_table(spark, data_dir, "sheet_rows"), min_correlation, min_months
    )
