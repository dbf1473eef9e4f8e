"""Development indicators in wide format: one row per series and area, and one column per year.

Unpivoting is deferred as long as possible, because shuffling wide rows moves each key once instead
of once per year.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grainsight.functions.names import quoted, quote_identifiers
from grainsight.operators.columns import require_columns
from grainsight.operators.countries import filter_countries
from grainsight.operators.filters import drop_missing, filter_values
from grainsight.operators.latest import latest_with_ties
from grainsight.operators.ranking import append_benchmark, top_k_per_group
from grainsight.operators.reshape import (
    select_latest_year_value,
    unpivot_years,
    find_year_columns,
)
from grainsight.runtime import materialize

MAIN_DATABASE = 2
STUNTING = "SH.STA.STNT.ME.ZS"
POPULATION = "DM.PPL.ALL"
SUB_SAHARAN_AFRICA = "SSF"

SERIES_KEY = ("db", "series")
AREA_SERIES_KEY = (*SERIES_KEY, "iso_code")
ID_COLUMNS = (*AREA_SERIES_KEY, "country_name")


class UnknownSeriesError(LookupError):
    """Raised when a requested series is not present in a job's input."""


def filter_series(
    df: DataFrame, series: str = STUNTING, db: int = MAIN_DATABASE
) -> DataFrame:
    """Filter a wide or long table to one series. Series codes are only unique within a database."""
    require_columns(df.columns, SERIES_KEY, "indicator_wide")
    return filter_values(df.filter(f"db = {int(db)}"), "series", series)


def require_series(
    df: DataFrame, series: str = STUNTING, db: int = MAIN_DATABASE
) -> DataFrame:
    """Like :func:`filter_series`, but raise :class:`UnknownSeriesError` if a non-empty input lacks the series."""
    series_rows = filter_series(df, series, db)
    if series_rows.isEmpty() and not df.isEmpty():
        raise UnknownSeriesError(f"There is no series {series} in database {db}.")
    return series_rows


def panel(wide: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and year, keeping nulls and duplicates."""
    require_columns(wide.columns, ID_COLUMNS, "indicator_wide")
    return unpivot_years(wide, ID_COLUMNS)


def unpivot_non_null_values(
    wide: DataFrame, id_columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Unpivot to one row of ``id_columns``, ``year`` and ``value`` per non-null value."""
    return drop_missing(unpivot_years(wide, id_columns), "value")


def average_duplicates(
    wide: DataFrame, keys: Sequence[str] = AREA_SERIES_KEY
) -> DataFrame:
    """Deduplicate to one wide row per area and series by averaging each year column."""
    require_columns(wide.columns, keys, "indicator_wide")
    means_sql = ", ".join(
        f"avg({quoted(name)}) AS {quoted(name)}"
        for name in find_year_columns(wide).values()
    )
    means = (
        drop_missing(wide, "iso_code")
        .groupBy(*keys)
        .agg(expr(f"struct({means_sql}) AS _cells"))
    )
    return means.selectExpr(*keys, "_cells.*")


def year_values_sql(wide: DataFrame) -> str:
    """Build a SQL expression for an array of a row's year values, in ascending year order."""
    return f"array({quote_identifiers(find_year_columns(wide).values())})"


def observations_sql(wide: DataFrame) -> str:
    """Build a SQL expression for a row's non-null values as an array of ``(year, value)`` structs, oldest first."""
    structs = (
        f"struct({year} AS year, {quoted(name)} AS value)"
        for year, name in find_year_columns(wide).items()
    )
    return f"filter(array({', '.join(structs)}), cell -> cell.value IS NOT NULL)"


def get_latest_values(wide: DataFrame) -> DataFrame:
    """Return the non-null values of the latest available year per area and series, keeping duplicates."""
    require_columns(wide.columns, ID_COLUMNS, "indicator_wide")
    # Materialize the latest values: they are read more than once and are much smaller than the wide rows.
    return latest_with_ties(
        materialize(select_latest_year_value(wide, ID_COLUMNS)), AREA_SERIES_KEY, "year"
    )


def compute_latest_means(
    wide: DataFrame, keys: Sequence[str] = AREA_SERIES_KEY
) -> DataFrame:
    """Return the latest available ``year`` and its mean ``value`` per area and series."""
    return select_latest_year_value(average_duplicates(wide, keys), keys)


def rank_countries(
    wide: DataFrame, countries: DataFrame, top_k: int, benchmark: str
) -> DataFrame:
    """Return the ``top_k`` countries by latest value for each series, followed by the ``benchmark`` area."""
    tiebreakers = ["iso_code", "country_name"]
    latest = get_latest_values(filter_countries(wide, countries, also=[benchmark]))
    top_countries = top_k_per_group(
        filter_countries(latest, countries), SERIES_KEY, "value", top_k, tiebreakers
    )
    return append_benchmark(
        top_countries,
        filter_values(latest, "iso_code", benchmark),
        SERIES_KEY,
        "value",
        tiebreakers,
    )
