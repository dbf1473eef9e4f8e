"""Jobs that process the economic outlook releases."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from grainsight.analysis import revisions
from grainsight.datasets import outlook
from grainsight.datasets.outlook import MIN_YEAR, RELEASE, TARGET_YEAR
from grainsight.operators.filters import filter_values
from grainsight.runtime import folder_or_new
from grainsight.sources.inputs import read_input
from grainsight.sources.keyed_table import KeyedTable
from grainsight.sources.tables import read_table


def outlook_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    release: str = RELEASE,
    strip_sign: bool = False,
    landed: str | None = None,
    sep: str = "\t",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Unpivot one release into a long-format table of numeric values by area, indicator and year.

    ``landed`` may point to the release's raw text file, which is read with ``sep`` and ``encoding``.
    ``strip_sign`` drops minus signs, for comparison with tables that were produced that way.
    """
    wide = read_input(
        spark,
        data_dir,
        "outlook_wide",
        landed,
        release=release,
        sep=sep,
        encoding=encoding,
    )
    return outlook.panel(outlook.filter_release(wide, release), strip_sign=strip_sign)


def as_of_year(
    spark: SparkSession,
    data_dir: str,
    *,
    indicators: Collection[str] | None = None,
    target_year: int = TARGET_YEAR,
    min_year: int = MIN_YEAR,
) -> DataFrame:
    """Return the latest value as of ``target_year`` per area and release, for ``indicators`` (default: all)."""
    wide = filter_values(
        read_table(spark, data_dir, "outlook_wide"), "subject_code", indicators
    )
    return outlook.get_latest_observations(wide, target_year, min_year)


def gdp_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    release: str = RELEASE,
    target_year: int = TARGET_YEAR,
    min_year: int = MIN_YEAR,
) -> DataFrame:
    """Return each area's latest GDP and GDP per capita as of ``target_year``."""
    return outlook.gdp_latest(
        read_table(spark, data_dir, "outlook_wide"), release, target_year, min_year
    )


def outlook_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that changed between consecutive releases."""
    return revisions.compute_outlook_changes(
        read_table(spark, data_dir, "outlook_wide")
    )


def outlook_release_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    releases: Collection[str] | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert the releases in order into a state table and return the current value for each key.

    To update an existing table incrementally, pass only the new ``releases``.
    """
    wide = filter_values(
        read_table(spark, data_dir, "outlook_wide"), "release_code", releases
    )
    versions = revisions.to_outlook_versions(outlook.extract_observations(wide))
    path = f"{folder_or_new(spark, state_dir)}/outlook_current"
    table = KeyedTable(
        spark,
        path,
        versions.schema,
        revisions.OUTLOOK_KEY,
        revisions.merge_outlook,
        merge_changes=False,
    )
    is_hot_series = revisions.build_hot_series_filter(wide)
    # There are only two releases a year, so the codes are safe to collect regardless of data volume.
    for (release,) in sorted(wide.select("release_code").distinct().collect()):
        table.upsert(
            revisions.merge_hot_series(
                filter_values(versions, "release_code", release), is_hot_series
            )
        )
    return table.read().drop("row_id")
