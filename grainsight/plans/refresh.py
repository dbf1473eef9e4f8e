"""The regular refresh of all published reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from grainsight.datasets import downloads, indicators, outlook, phase_feed, places
from grainsight.datasets.fertilizer import FACT_COLUMNS
from grainsight.operators.columns import require_columns
from grainsight.operators.grids import GRID_COLUMNS
from grainsight.operators.reshape import find_year_columns
from grainsight.plans import (
    commodities,
    fertilizer,
    nutrition,
    phases,
    price_index,
    spending,
)
from grainsight.runtime import folder_or_new, run_concurrently
from grainsight.sources.sinks import append_timestamp, read_csv_output
from grainsight.sources.tables import read_table

RUN_LOG = "updates"

# The regular reports and the CSV outputs that each writes.
REPORTS = {
    phases.phase_rankings_live: (
        phases.SNAPSHOT_OUTPUT,
        *phases.RANKING_OUTPUTS.values(),
    ),
    nutrition.stunting_ranking: (nutrition.RANKING_OUTPUT,),
    spending.food_share_vs_income: (spending.SHARE_OUTPUT,),
    commodities.commodity_price_history: (commodities.PRICES_OUTPUT,),
    price_index.export_restrictions: (price_index.RESTRICTIONS_OUTPUT,),
    fertilizer.dependence_map: (fertilizer.MAP_OUTPUT,),
}

NEEDED_COLUMNS = {
    "countries": ("iso3", "iso2", "name_short", "name_pattern", "continent"),
    "downloads": downloads.FILE_COLUMNS,
    "fertilizer_facts": FACT_COLUMNS,
    "income_groups": places.INCOME_COLUMNS,
    "indicator_wide": indicators.ID_COLUMNS,
    "map_shapes": places.SHAPE_COLUMNS,
    "outlook_wide": outlook.KEY_COLUMNS,
    "phase_records": phase_feed.RECORD_COLUMNS,
    "sheet_rows": GRID_COLUMNS,
}
_WIDE_TABLES = ("indicator_wide", "outlook_wide")


def refresh_all_reports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the six regular reports and give the number of records read back from each output.

    All inputs are checked before anything is overwritten. The run log ``updates`` gets its timestamp
    only after every output is written, so a refresh that stops midway logs nothing and can simply be
    started again.
    """
    output_dir = folder_or_new(spark, output_dir)
    run_concurrently(
        spark,
        *(partial(_check_input, spark, data_dir, name) for name in NEEDED_COLUMNS),
    )

    def count_records(output: str) -> int:
        return read_csv_output(
            spark, f"{output_dir}/{output}", "first_field string"
        ).count()

    def publish(report, outputs: tuple[str, ...]) -> list[str]:
        report(spark, data_dir, output_dir=output_dir)
        counts = run_concurrently(
            spark, *(partial(count_records, output) for output in outputs)
        )
        return [
            f"('{output}', '{report.__name__}', {count}L)"
            for output, count in zip(outputs, counts)
        ]

    published = run_concurrently(
        spark,
        *(partial(publish, report, outputs) for report, outputs in REPORTS.items()),
    )
    append_timestamp(spark, f"{output_dir}/{RUN_LOG}")
    rows = ", ".join(row for rows in published for row in rows)
    return spark.sql(f"VALUES {rows} AS outputs(output_name, report, row_count)")


def _check_input(spark: SparkSession, data_dir: str, name: str) -> None:
    table = read_table(spark, data_dir, name)
    require_columns(table.columns, NEEDED_COLUMNS[name], name)
    if name in _WIDE_TABLES:
        find_year_columns(table, name)
    if name == "indicator_wide":
        indicators.require_series(table)
