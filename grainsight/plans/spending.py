"""Jobs that compute food's share of household spending."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from grainsight.datasets import outlook, places, spending
from grainsight.datasets.spending import YEARS
from grainsight.models.engel_curve import fit_engel_curves
from grainsight.operators.aggregates import pooled_share
from grainsight.operators.countries import filter_countries
from grainsight.runtime import folder_or_new, materialize, run_concurrently
from grainsight.sources.sinks import report_rejects, write_csv
from grainsight.sources.tables import read_table

SHARE_OUTPUT = "food_share_chart"


def food_spending(
    spark: SparkSession, data_dir: str, *, years: Collection[int] = YEARS
) -> DataFrame:
    """Aggregate spending over ``years`` by raw country name and compute food's share of it."""
    sheets = spending.filter_year_sheets(
        read_table(spark, data_dir, "sheet_rows"), years
    )
    return spending.aggregate_by_raw_country_name(
        sheets, read_table(spark, data_dir, "countries")
    )


def food_spending_by_country(
    spark: SparkSession, data_dir: str, *, years: Collection[int] = YEARS
) -> DataFrame:
    """Aggregate spending by resolved ISO code, combining different spellings of the same country."""
    spending_by_name = food_spending(spark, data_dir, years=years)
    spelling_count = expr("count(*) AS spellings")
    return pooled_share(
        spending_by_name,
        ["iso_code", "continent"],
        "food_exp",
        "total_cons_exp",
        spelling_count,
    )


def food_share_vs_income(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Collection[int] = YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Join food's share of spending with GDP per capita and income group. Writes ``food_share_chart``.

    Sheets that lack a spending column are reported as rejects.
    """
    output_dir = folder_or_new(spark, output_dir)
    countries = read_table(spark, data_dir, "countries")
    sheets = spending.filter_year_sheets(
        read_table(spark, data_dir, "sheet_rows"), years
    )

    def build_report() -> DataFrame:
        return materialize(
            spending.aggregate_by_raw_country_name(sheets, countries)
            .transform(
                outlook.add_gdp,
                filter_countries(
                    read_table(spark, data_dir, "outlook_wide"), countries, "iso"
                ),
            )
            .transform(
                places.add_income_level, read_table(spark, data_dir, "income_groups")
            )
        )

    report, _ = run_concurrently(
        spark,
        build_report,
        lambda: report_rejects(
            spending.find_invalid_sheets(sheets), output_dir, "spending_sheets"
        ),
    )
    write_csv(report, f"{output_dir}/{SHARE_OUTPUT}", order_by=["country"])
    return report


def food_share_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an Engel curve for each year, regressing food's share of spending on log total spending."""
    sheets = spending.filter_year_sheets(
        read_table(spark, data_dir, "sheet_rows"), years=None
    )
    return fit_engel_curves(spending.extract_spending_rows(sheets))
