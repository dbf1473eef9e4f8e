"""The live feed of hunger phase analyses. Records may be duplicated, revised or arrive late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from grainsight.functions.arithmetic import sum_columns
from grainsight.functions.dates import (
    DateLike,
    as_date,
    parse_month_label,
    shift_month_start,
)
from grainsight.functions.names import column
from grainsight.functions.phases import (
    CRISIS_PHASES,
    PHASES,
    classify_source,
    flatten_phases,
)
from grainsight.operators.columns import (
    with_column_no_pushdown,
    require_columns,
    select_strict,
)
from grainsight.operators.countries import convert_code
from grainsight.operators.latest import latest_per_key

# Grace period per source: the number of months an analysis stays valid after its end date.
CH_GRACE_MONTHS = 5
IPC_GRACE_MONTHS = 3

RECORD_COLUMNS = (
    "record_id",
    "country",
    "period_from",
    "period_to",
    "year",
    "title",
    "phases",
)
SNAPSHOT_COLUMNS = (
    "iso_code",
    "country_name",
    *PHASES,
    "phase_3plus",
    "from_date",
    "to_date",
    "source",
)

# Year takes precedence over end date. A null year or end date sorts as the most recent.
RECENCY_COLUMNS = ("year", "to_date", "record_id")


def flatten(records: DataFrame) -> DataFrame:
    """Add ``from_date``, ``to_date``, ``source``, the five phase counts and ``phase_3plus``."""
    require_columns(records.columns, RECORD_COLUMNS, "phase_records")
    phase_counts = flatten_phases("phases")
    return records.withColumns(
        {
            "from_date": parse_month_label("period_from"),
            "to_date": parse_month_label("period_to"),
            "source": classify_source("title"),
            **phase_counts,
            "phase_3plus": sum_columns(*(phase_counts[name] for name in CRISIS_PHASES)),
        }
    )


def add_country(flat_records: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``iso_code`` and ``country_name``. For zones and regions, both fall back to the source code."""
    country_columns = {"iso_code": "iso3", "country_name": "name_short"}
    return convert_code(
        flat_records, countries, "country", country_columns, match_on=["iso2"]
    )


def keep_latest(flat_records: DataFrame, *keys: str) -> DataFrame:
    """Return the most recent record for each key."""
    return latest_per_key(flat_records, keys, RECENCY_COLUMNS, nulls_win=True)


def build_snapshot_candidates(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Project records with a non-null country to the snapshot columns plus ``record_id`` and ``year``."""
    enriched = add_country(flatten(records).filter("country IS NOT NULL"), countries)
    return select_strict(enriched, [*SNAPSHOT_COLUMNS, "record_id", "year"])


def snapshot(
    records: DataFrame,
    countries: DataFrame,
    *,
    latest: bool = True,
    valid_on: DateLike | None = None,
) -> DataFrame:
    """Return the latest analysis per area, or all analyses if ``latest`` is false.

    If ``valid_on`` is set, expired analyses are dropped. This filter runs after deduplication, so an
    area whose latest analysis has expired never falls back to another one.
    """
    rows = build_snapshot_candidates(records, countries)
    if latest:
        rows = keep_latest(rows, "iso_code")
    if valid_on is not None:
        rows = filter_still_valid(rows, valid_on)
    return rows.drop("record_id", "year")


def grace_months() -> Column:
    """Return the number of months each analysis stays valid after its end date, based on ``source``."""
    return when(column("source") == "CH", CH_GRACE_MONTHS).otherwise(IPC_GRACE_MONTHS)


def filter_still_valid(flat_records: DataFrame, as_of: DateLike) -> DataFrame:
    """Keep the analyses that are valid in the month of ``as_of``, including those for future periods."""
    return flat_records.filter(
        column("to_date") >= shift_month_start(lit(as_date(as_of)), -grace_months())
    )


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Return flattened records with a country, an end date and five counts whose sum, ``analysed``, is positive."""
    flat_records = flatten(records).withColumn("analysed", sum_columns(*PHASES))
    return flat_records.filter(
        "country IS NOT NULL AND to_date IS NOT NULL AND analysed > 0"
    )


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add a ``problems`` array with the names of the validation rules that each record fails."""
    invalid_count_exprs = (
        f"(size(phases) > {index} AND coalesce({name} < 0, true))"
        for index, name in enumerate(PHASES)
    )
    rules = {
        "no_country": "country IS NULL OR country = ''",
        "no_year": "year IS NULL",
        "no_title": "title IS NULL",
        "bad_period": "from_date IS NULL OR to_date IS NULL",
        "reversed_period": "to_date < from_date",
        "short_phases": f"phases IS NULL OR size(phases) < {len(PHASES)}",
        "bad_population": " OR ".join(invalid_count_exprs),
    }
    violations_sql = ", ".join(
        f"if({condition}, array('{name}'), array())"
        for name, condition in rules.items()
    )
    validated = with_column_no_pushdown(
        flatten(records), "problems", expr(f"concat({violations_sql})")
    )
    return select_strict(validated, [*records.columns, "problems"])
