"""Parse the food price index from publisher pages and the CSV files they link to."""

from pyspark.sql import DataFrame

from grainsight.datasets.downloads import select_dataset_files
from grainsight.functions.dates import parse_iso_month
from grainsight.functions.links import extract_link
from grainsight.functions.numbers import parse_decimal
from grainsight.operators.documents import parse_csv_lines
from grainsight.operators.joins import lookup
from grainsight.operators.latest import latest_per_key

PAGES_DATASET = "price_page"
FILES_DATASET = "price_index"
LINK_LABEL = "CSV"
BASE_URL = "https://stats.example/"
TITLE_LINES = 2

# Index columns in file order, mapped to their published names. The source files label the fifth ``Oils``.
INDICES = {
    "food_price_index": "Food Price Index",
    "meat": "Meat",
    "dairy": "Dairy",
    "cereals": "Cereals",
    "vegetable_oil": "Vegetable Oil",
    "sugar": "Sugar",
}


def extract_page_links(
    downloads: DataFrame, label: str = LINK_LABEL, base_url: str = BASE_URL
) -> DataFrame:
    """Return each fetched page with its download ``link``, or a null link if it has none."""
    pages = select_dataset_files(downloads, PAGES_DATASET, "url", "fetched_at")
    return pages.withColumn("link", extract_link("body", label, base_url)).drop("body")


def filter_successful_downloads(downloads: DataFrame) -> DataFrame:
    """Return the price index downloads that have a non-null body."""
    return select_dataset_files(downloads, FILES_DATASET, "url", "fetched_at").filter(
        "body IS NOT NULL"
    )


def get_latest_linked_files(
    downloads: DataFrame, label: str = LINK_LABEL, base_url: str = BASE_URL
) -> DataFrame:
    """Return the latest successful download of each URL that a page links to."""
    linked_urls = (
        extract_page_links(downloads, label, base_url)
        .selectExpr("link AS url")
        .distinct()
    )
    files = filter_successful_downloads(downloads)
    # Bodies are large, so find the latest download IDs first and fetch only their bodies.
    latest_files = latest_per_key(
        files.drop("body"), ["url"], ["fetched_at", "download_id"]
    ).join(linked_urls, "url", "left_semi")
    return lookup(
        files, latest_files.select("download_id"), ["download_id"], "left_semi"
    )


def parse_monthly_lines(files: DataFrame, title_lines: int = TITLE_LINES) -> DataFrame:
    """Parse each CSV line with a valid date into a typed row, including its ``line_no``."""
    lines = parse_csv_lines(files, ["date", *INDICES], skip_lines=title_lines + 1)
    typed_df = lines.withColumns(
        {
            "date": parse_iso_month("date"),
            **{name: parse_decimal(name) for name in INDICES},
        }
    )
    return typed_df.filter("date IS NOT NULL")
