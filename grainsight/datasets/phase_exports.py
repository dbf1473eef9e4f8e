"""Manually downloaded hunger phase CSV files: a title, a header, one line per country, then footnotes."""

from pyspark.sql import DataFrame

from grainsight.datasets.downloads import select_dataset_files
from grainsight.functions.numbers import parse_count
from grainsight.functions.phases import RANKED_PHASES
from grainsight.functions.text import recode
from grainsight.operators.documents import parse_csv_lines
from grainsight.runtime import materialize

DATASET = "phase_export"
FIELDS = ("country", *RANKED_PHASES, "period_start", "period_end", "source")

# Display names for countries and regions whose full names are too long for charts.
SHORT_NAMES = {
    "United Republic of Tanzania": "Tanzania",
    "Tri-national Central America": "Central America",
    "Democratic Republic of the Congo": "DRC",
    "Central African Republic": "CAR",
}

_HAS_INVALID_COUNT = " OR ".join(
    f"({name} IS NOT NULL AND {name}_count IS NULL)" for name in RANKED_PHASES
)


def parse_raw_lines(downloads: DataFrame) -> DataFrame:
    """Parse every line after the title and header into string fields, including footnote lines."""
    return parse_csv_lines(
        select_dataset_files(downloads, DATASET, "url"), FIELDS, skip_lines=2
    )


def parse_valid_lines(downloads: DataFrame) -> DataFrame:
    """Return the country lines whose counts are integers or empty, keeping the source country names."""
    return _select_valid_lines(_parse_country_lines(downloads))


def split_valid_and_invalid_lines(downloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the country lines into valid and invalid DataFrames in a single pass over the files.

    Valid lines match :func:`parse_valid_lines` with ``SHORT_NAMES`` applied; invalid lines keep their
    raw string fields. ``phase_3plus`` is read from the source, never derived.
    """
    lines = materialize(_parse_country_lines(downloads))
    invalid_lines = lines.filter(_HAS_INVALID_COUNT).selectExpr(
        "download_id", "url", "line_no", *FIELDS
    )
    return (
        _select_valid_lines(lines).withColumn(
            "country", recode("country", SHORT_NAMES)
        ),
        invalid_lines,
    )


def _select_valid_lines(lines: DataFrame) -> DataFrame:
    field_exprs = (
        f"{name}_count AS {name}" if name in RANKED_PHASES else name for name in FIELDS
    )
    return lines.filter(f"NOT ({_HAS_INVALID_COUNT})").selectExpr(
        "download_id", "line_no", *field_exprs
    )


def _parse_country_lines(downloads: DataFrame) -> DataFrame:
    lines = parse_raw_lines(downloads).filter("source IS NOT NULL")
    return lines.withColumns(
        {f"{name}_count": parse_count(name) for name in RANKED_PHASES}
    )
