"""Read job inputs from prepared tables or, if the caller specifies them, from landed source files."""

from pyspark.sql import DataFrame, SparkSession

from grainsight.sources import landed as landed_files
from grainsight.sources.listing import FileSource
from grainsight.sources.tables import FILE_NO, read_table

LANDED_READERS = {
    "countries": landed_files.countries,
    "income_groups": landed_files.income_groups,
    "map_shapes": landed_files.map_shapes,
    "fertilizer_facts": landed_files.fertilizer_facts,
    "undernourishment_facts": landed_files.undernourishment_facts,
    "indicator_wide": landed_files.indicator_wide,
    "outlook_wide": landed_files.outlook_wide,
    "phase_records": landed_files.phase_records,
    "population_responses": landed_files.population_responses,
    "downloads": landed_files.downloads,
    "workbooks": landed_files.workbooks,
}


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    landed: FileSource | None,
    **reader_options
) -> DataFrame:
    """Read the input ``name`` from the ``landed`` files if given, otherwise from its table in ``data_dir``."""
    if landed is None:
        return read_table(spark, data_dir, name)
    return LANDED_READERS[name](spark, landed, **reader_options).drop(FILE_NO)
