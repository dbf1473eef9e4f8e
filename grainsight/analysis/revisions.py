"""Detect revisions to published data and deduplicate records to their latest version.

The ``merge_*`` functions return one row per key. They are order-independent and idempotent, so
batches can arrive late or be replayed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from grainsight.datasets import outlook
from grainsight.operators.columns import select_strict
from grainsight.operators.filters import drop_missing
from grainsight.operators.latest import latest_per_key
from grainsight.operators.reshape import find_year_columns
from grainsight.operators.skew import detect_hot_keys, reduce_where

OUTLOOK_SERIES_KEY = ("iso_code", "indicator")
OUTLOOK_KEY = (*OUTLOOK_SERIES_KEY, "year")
FERTILIZER_KEY = ("area", "item", "element", "year")
PRICE_INDEX_KEY = ("url", "date")


def compute_outlook_changes(wide: DataFrame) -> DataFrame:
    """Return the outlook values that differ from the most recent earlier release containing them.

    Each series is shuffled as one row per release and only exploded by year after the aggregations.
    """
    years = list(find_year_columns(wide, "outlook_wide"))
    year_values_sql = ", ".join(
        f"max_by(value, if(year = {year}, row_id, NULL))" for year in years
    )
    return (
        outlook.extract_observations(wide)
        .groupBy("iso_code", "indicator", "release_code")
        .agg(expr(f"array({year_values_sql}) AS cells"))
        .groupBy("iso_code", "indicator")
        .agg(expr("sort_array(collect_list(struct(release_code, cells))) AS releases"))
        .selectExpr(
            "*", f"posexplode(array({', '.join(map(str, years))})) AS (place, year)"
        )
        .selectExpr(
            *OUTLOOK_KEY,
            "place",
            "filter(releases, r -> r.cells[place] IS NOT NULL) AS versions",
        )
        .selectExpr("*", "posexplode_outer(versions) AS (i, version)")
        .selectExpr(
            *OUTLOOK_KEY,
            "version.release_code",
            "get(versions, i - 1).release_code AS previous_release",
            "get(versions, i - 1).cells[place] AS previous_value",
            "version.cells[place] AS value",
        )
        .filter("value != previous_value")
        .selectExpr("*", "value - previous_value AS revision")
    )


def to_outlook_versions(observations: DataFrame) -> DataFrame:
    """Project outlook observations to the input schema of :func:`merge_outlook`."""
    return observations.selectExpr(
        *OUTLOOK_KEY, "value", "release_code", "release_code AS first_release", "row_id"
    )


def merge_outlook(versions: DataFrame) -> DataFrame:
    """Keep the last row of the latest release per key, preserving the earliest ``first_release``.

    Partitioning by series keeps its years adjacent, so their repeated values compress well.
    Each series goes to a single task, so pre-aggregate new data with :func:`merge_hot_series` to limit skew.
    """
    # Set the count explicitly: AQE coalesces by compressed size and would give each task more rows to sort.
    num_partitions = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _get_latest_versions(
        versions.repartition(num_partitions, *OUTLOOK_SERIES_KEY)
    )


def build_hot_series_filter(wide: DataFrame) -> Column:
    """Build a predicate matching hot series, i.e. those that account for a large share of the wide rows."""
    series_rows = drop_missing(
        wide.withColumnsRenamed(outlook.PANEL_COLUMN_RENAMES), *OUTLOOK_SERIES_KEY
    )
    return detect_hot_keys(series_rows, OUTLOOK_SERIES_KEY).is_hot


def merge_hot_series(versions: DataFrame, is_hot: Column) -> DataFrame:
    """Merge only the rows matching :func:`build_hot_series_filter`, using map-side partial aggregation."""
    return reduce_where(versions, is_hot, _get_latest_versions)


def to_fertilizer_versions(facts: DataFrame) -> DataFrame:
    """Drop facts with a null key column and project the rest to the input schema of :func:`merge_fertilizer`."""
    selected_facts = select_strict(
        facts, [*FERTILIZER_KEY, "value", "flag", "fetched_at"], "fertilizer_facts"
    )
    return drop_missing(selected_facts, *FERTILIZER_KEY).selectExpr(
        "*", "fetched_at AS first_fetched_at"
    )


def get_null_key_fertilizer_facts(facts: DataFrame) -> DataFrame:
    """Return the facts with a null key column, which :func:`to_fertilizer_versions` drops."""
    return facts.filter(" OR ".join(f"{name} IS NULL" for name in FERTILIZER_KEY))


def merge_fertilizer(versions: DataFrame) -> DataFrame:
    """Keep the latest record per key, preserving the earliest ``first_fetched_at``.

    Ties are broken by the highest value, then flag. The value and flag always come from the same record.
    """
    return (
        versions.groupBy(*FERTILIZER_KEY)
        .agg(
            expr("max(struct(fetched_at, value, flag)) AS newest"),
            expr("min(first_fetched_at) AS first_fetched_at"),
        )
        .selectExpr(
            *FERTILIZER_KEY,
            "newest.value",
            "newest.flag",
            "newest.fetched_at",
            "first_fetched_at",
        )
    )


def merge_price_index(lines: DataFrame) -> DataFrame:
    """Deduplicate by URL and date, keeping the entire last line of the latest download."""
    return latest_per_key(
        lines, PRICE_INDEX_KEY, ["fetched_at", "download_id", "line_no"]
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy(*OUTLOOK_KEY)
        .agg(
            expr("max(struct(release_code, row_id, value)) AS newest"),
            expr("min(first_release) AS first_release"),
        )
        .selectExpr(
            *OUTLOOK_KEY,
            "newest.value",
            "newest.release_code",
            "first_release",
            "newest.row_id",
        )
    )
