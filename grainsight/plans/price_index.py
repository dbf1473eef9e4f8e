"""Food price index and export restriction jobs, both sourced from downloaded text files."""

from pyspark.sql import DataFrame, SparkSession

from grainsight.analysis import prices, revisions
from grainsight.datasets import price_index, restrictions
from grainsight.datasets.price_index import BASE_URL, INDICES, LINK_LABEL, TITLE_LINES
from grainsight.functions.dates import DateLike, as_date
from grainsight.operators.batches import split_by_range
from grainsight.operators.filters import filter_range
from grainsight.runtime import folder_or_new, materialize
from grainsight.sources.inputs import read_input
from grainsight.sources.keyed_table import KeyedTable
from grainsight.sources.sinks import write_csv
from grainsight.sources.tables import read_table

RESTRICTIONS_OUTPUT = "ifpri_restriction"


def extract_link(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = LINK_LABEL,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Extract the data download link from each fetched publisher page."""
    links = price_index.extract_page_links(
        read_table(spark, data_dir, "downloads"), label, base_url
    )
    return links.select("download_id", "url", "link")


def food_price_index(
    spark: SparkSession,
    data_dir: str,
    *,
    title_lines: int = TITLE_LINES,
    landed: str | None = None,
) -> DataFrame:
    """Parse all downloaded versions of the index files into one typed table."""
    files = price_index.filter_successful_downloads(
        read_input(
            spark, data_dir, "downloads", landed, dataset=price_index.FILES_DATASET
        )
    )
    return price_index.parse_monthly_lines(files, title_lines).selectExpr(
        "download_id", "line_no", "url", "date", *INDICES
    )


def price_index_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = "2000-01-01",
    label: str = LINK_LABEL,
    base_url: str = BASE_URL,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the six indices since ``start_date`` from each page's latest linked file. Writes ``fao_fpi_main``."""
    files = price_index.get_latest_linked_files(
        read_table(spark, data_dir, "downloads"), label, base_url
    )
    return _write_price_index_report(
        files, start_date, f"{folder_or_new(spark, output_dir)}/fao_fpi_main"
    )


def price_index_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = "2010-01-01",
    label: str = LINK_LABEL,
    base_url: str = BASE_URL,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the six indices since ``start_date`` for the story chart. Writes ``fao_fpi_scrolly``."""
    files = price_index.get_latest_linked_files(
        read_table(spark, data_dir, "downloads"), label, base_url
    )
    return _write_price_index_report(
        files, start_date, f"{folder_or_new(spark, output_dir)}/fao_fpi_scrolly"
    )


def price_index_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert downloads into a persisted table in ``batches`` and return the current history for each URL."""
    downloads = read_table(spark, data_dir, "downloads")
    parsed_batches = [
        price_index.parse_monthly_lines(price_index.filter_successful_downloads(batch))
        for batch in split_by_range(downloads, "download_id", batches)
    ]
    path = f"{folder_or_new(spark, state_dir)}/price_index_current"
    table = KeyedTable(
        spark,
        path,
        parsed_batches[0].schema,
        revisions.PRICE_INDEX_KEY,
        revisions.merge_price_index,
    )
    for batch_df in parsed_batches:
        table.upsert(batch_df)
    return table.read().selectExpr("url", "date", *INDICES, "download_id")


def export_restrictions(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the weekly share of trade under export restrictions in three crises. Writes ``ifpri_restriction``."""
    downloads = read_input(
        spark, data_dir, "downloads", landed, dataset=restrictions.DATASET
    )
    report = restrictions.parse_weekly_shares(downloads).drop("line_no")
    headers = {"download_id": "download_id", "week": "Week", **restrictions.CRISES}
    write_csv(
        report,
        f"{folder_or_new(spark, output_dir)}/{RESTRICTIONS_OUTPUT}",
        headers=headers,
    )
    return report


def restriction_crisis_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three crises by peak share and by mean share over the weeks they have in common."""
    return prices.compare_crises(
        restrictions.parse_weekly_shares(read_table(spark, data_dir, "downloads"))
    )


def _write_price_index_report(
    files: DataFrame, start_date: DateLike, path: str
) -> DataFrame:
    monthly_indices = filter_range(
        price_index.parse_monthly_lines(files), "date", low=as_date(start_date)
    )
    report = materialize(
        monthly_indices.selectExpr("url", "date", *INDICES, "date AS date_popup")
    )
    write_csv(
        report, path, headers={name: INDICES.get(name, name) for name in report.columns}
    )
    return report
