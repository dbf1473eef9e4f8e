"""Parse the share of food trade under export restrictions, by week since the start of each of three crises."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grainsight.datasets.downloads import select_dataset_files
from grainsight.functions.numbers import parse_decimal
from grainsight.operators.documents import parse_csv_lines

DATASET = "restrictions"

# Crisis columns in file order, mapped to their published names. The source files label the last ``Ukraine Crisis [2022]``.
CRISES = {
    "food_price_crisis_2008": "Food Price Crisis[2008]",
    "covid_19_2020": "Covid-19 [2020]",
    "war_in_ukraine_2022": "Russia's war in Ukraine [2022]",
}
CRISIS_YEARS = (2008, 2020, 2022)


def parse_weekly_shares(downloads: DataFrame) -> DataFrame:
    """Parse each CSV line that starts with a week number. ``NA`` and other non-numeric values become null."""
    lines = parse_csv_lines(
        select_dataset_files(downloads, DATASET), ["week", *CRISES], skip_lines=1
    )
    week = expr("try_cast(week AS int)")
    typed_df = lines.withColumns(
        {"week": week, **{name: parse_decimal(name) for name in CRISES}}
    )
    return typed_df.filter("week IS NOT NULL")
