"""Economic outlook releases in wide format: one row per area and subject, and one string column per year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from grainsight.functions.arithmetic import scale_units
from grainsight.functions.names import column
from grainsight.functions.numbers import parse_number_lenient
from grainsight.functions.text import recode
from grainsight.operators.columns import with_column_no_pushdown, require_columns
from grainsight.operators.filters import drop_missing, filter_range, filter_values
from grainsight.operators.joins import lookup
from grainsight.operators.latest import as_of_year
from grainsight.operators.reshape import (
    select_latest_year_value,
    unpivot_years,
    find_year_columns,
)
from grainsight.runtime import materialize

RELEASE = "2022_1"
TARGET_YEAR = 2022
MIN_YEAR = 2018

# Subject codes for GDP (in billions) and GDP per capita.
GDP_SUBJECTS = {"gdp": "NGDPD", "gdp_per_capita": "NGDPDPC"}
BILLION = 1e9

KEY_COLUMNS = ("row_id", "release_code", "subject_code", "iso")
PANEL_COLUMN_RENAMES = {
    "iso": "iso_code",
    "subject_code": "indicator",
    "subject_descriptor": "indicator_name",
}


def filter_release(wide: DataFrame, release: str = RELEASE) -> DataFrame:
    """Filter to the rows of one release."""
    require_columns(wide.columns, KEY_COLUMNS, "outlook_wide")
    return filter_values(wide, "release_code", release)


def panel(wide: DataFrame, *, strip_sign: bool = False) -> DataFrame:
    """Unpivot to one row per input row and year, excluding footer rows. Non-numeric values become null."""
    id_columns = ["iso", "subject_code", "subject_descriptor", "units", "scale"]
    require_columns(wide.columns, ["row_id", *id_columns], "outlook_wide")
    unpivoted = unpivot_years(
        wide.filter("iso IS NOT NULL OR subject_code IS NOT NULL"),
        ["row_id", *id_columns],
    )
    value = parse_number_lenient("value", strip_sign=strip_sign)
    return unpivoted.select(
        "row_id", "year", *id_columns, value.alias("value")
    ).withColumnsRenamed(PANEL_COLUMN_RENAMES)


def extract_observations(
    wide: DataFrame, min_year: int = 1, max_year: int = 9999
) -> DataFrame:
    """Unpivot to one row per numeric value in the year range, dropping rows without an area or subject.

    The output columns are ``row_id``, ``release_code``, ``indicator``, ``iso_code``, ``year`` and ``value``.
    """
    unpivoted = unpivot_years(
        _filter_and_prune_years(wide, min_year, max_year), KEY_COLUMNS
    )
    parsed = with_column_no_pushdown(
        filter_range(unpivoted, "year", min_year, max_year),
        "value",
        parse_number_lenient("value"),
    )
    return drop_missing(parsed, "value").withColumnsRenamed(PANEL_COLUMN_RENAMES)


def get_latest_observations(
    wide: DataFrame, target_year: int = TARGET_YEAR, min_year: int = MIN_YEAR
) -> DataFrame:
    """Return the latest observations up to ``target_year`` per release, indicator and area.

    The output columns are those of :func:`extract_observations`.
    """
    rows = _filter_and_prune_years(wide, min_year, target_year)
    parsed = rows.withColumns(
        {name: parse_number_lenient(name) for name in find_year_columns(rows).values()}
    )
    latest_values = materialize(
        select_latest_year_value(parsed, KEY_COLUMNS).withColumnsRenamed(
            PANEL_COLUMN_RENAMES
        )
    )
    return as_of_year(
        latest_values, ["release_code", "indicator", "iso_code"], target_year, min_year
    )


def filter_gdp_rows(
    wide: DataFrame, measures: Sequence[str], release: str = RELEASE
) -> DataFrame:
    """Filter a release to the wide rows for the given ``measures`` (``gdp`` or ``gdp_per_capita``)."""
    return filter_values(
        filter_release(wide, release),
        "subject_code",
        [GDP_SUBJECTS[name] for name in measures],
    )


def gdp_latest(
    wide: DataFrame,
    release: str = RELEASE,
    target_year: int = TARGET_YEAR,
    min_year: int = MIN_YEAR,
) -> DataFrame:
    """Return each area's latest GDP and GDP per capita in base units, keeping duplicates."""
    latest = get_latest_observations(
        filter_gdp_rows(wide, list(GDP_SUBJECTS), release), target_year, min_year
    )
    return _to_gdp_measures(latest).select("iso_code", "measure", "year", "value")


def get_latest_gdp_by_area(
    wide: DataFrame,
    measures: Sequence[str],
    release: str = RELEASE,
    target_year: int = TARGET_YEAR,
    min_year: int = MIN_YEAR,
) -> DataFrame:
    """Return one row per ``iso_code`` with each measure's latest value, breaking ties by highest ``row_id``."""
    gdp_values = _to_gdp_measures(
        extract_observations(
            filter_gdp_rows(wide, measures, release), min_year, target_year
        )
    )
    agg_exprs = (
        expr(f"max_by(value, if(measure = '{name}', (year, row_id), NULL)) AS {name}")
        for name in measures
    )
    return gdp_values.groupBy("iso_code").agg(*agg_exprs)


def add_gdp(
    df: DataFrame,
    wide: DataFrame,
    measures: Sequence[str] = ("gdp_per_capita",),
    code: str = "iso_code",
    **choice,
) -> DataFrame:
    """Left join the measures from :func:`get_latest_gdp_by_area` on ``code``, preserving the row count."""
    return lookup(
        df,
        get_latest_gdp_by_area(wide, measures, **choice).withColumnRenamed(
            "iso_code", code
        ),
        [code],
    )


def _filter_and_prune_years(wide: DataFrame, min_year: int, max_year: int) -> DataFrame:
    """Drop rows without an area or subject, and prune out-of-range year columns unless none would remain.

    Filtering on the unpivoted year alone would not prune those columns from the scan.
    """
    require_columns(wide.columns, KEY_COLUMNS, "outlook_wide")
    year_columns = find_year_columns(wide, "outlook_wide")
    out_of_range_columns = [
        name for year, name in year_columns.items() if not min_year <= year <= max_year
    ]
    rows = drop_missing(wide, "iso", "subject_code")
    return (
        rows.drop(*out_of_range_columns)
        if len(out_of_range_columns) < len(year_columns)
        else rows
    )


def _to_gdp_measures(observations: DataFrame) -> DataFrame:
    in_billions = column("indicator") == GDP_SUBJECTS["gdp"]
    return observations.withColumns(
        {
            "measure": recode(
                "indicator", {subject: name for name, subject in GDP_SUBJECTS.items()}
            ),
            "value": when(in_billions, scale_units("value", BILLION)).otherwise(
                column("value")
            ),
        }
    )
