"""Raw downloaded text files, each belonging to one dataset."""

from pyspark.sql import DataFrame

from grainsight.operators.columns import select_strict
from grainsight.operators.filters import filter_values

FILE_COLUMNS = ("download_id", "dataset", "body")


def select_dataset_files(
    downloads: DataFrame, dataset: str, *extra_columns: str
) -> DataFrame:
    """Select ``download_id``, ``body`` and any ``extra_columns`` from the downloads of one dataset."""
    files = select_strict(downloads, [*FILE_COLUMNS, *extra_columns], "downloads")
    return filter_values(files, "dataset", dataset).drop("dataset")
