"""Clean annual undernourishment measures, whose string values may be censored, such as ``<2.5``."""

from pyspark.sql import DataFrame

from grainsight.datasets.places import AREA_RENAMES
from grainsight.functions.numbers import parse_censored
from grainsight.functions.text import recode, sentinel_to_null
from grainsight.operators.columns import (
    with_column_no_pushdown,
    require_columns,
    select_strict,
)
from grainsight.operators.filters import filter_values
from grainsight.operators.joins import pair_measures
from grainsight.runtime import materialize

# Source labels for the two headline measures.
RATE_ITEM = "Prevalence of undernourishment (percent) (annual value)"
HEADCOUNT_ITEM = "Number of people undernourished (million) (annual value)"

FACT_COLUMNS = ("area", "item", "year", "value")


def filter_area(facts: DataFrame, area: str) -> DataFrame:
    """Return the raw facts whose area label :func:`clean_facts` normalizes to ``area``."""
    labels = [
        label
        for label in (area, *AREA_RENAMES)
        if AREA_RENAMES.get(label, label) == area
    ]
    return filter_values(facts, "area", labels)


def clean_facts(facts: DataFrame) -> DataFrame:
    """Normalize area names and parse ``value`` as a number, keeping the original string in ``value_text``.

    Drops the rows reported by :func:`get_invalid_facts`.
    """
    normalized_df = select_strict(
        facts, FACT_COLUMNS, "undernourishment_facts"
    ).withColumns(
        {
            "area": recode("area", AREA_RENAMES),
            "value_text": sentinel_to_null("value", ""),
        }
    )
    return with_column_no_pushdown(
        normalized_df, "value", parse_censored("value")
    ).filter("value_text IS NULL OR value IS NOT NULL")


def get_invalid_facts(facts: DataFrame) -> DataFrame:
    """Return the raw facts whose value is non-empty and cannot be parsed as a number."""
    require_columns(facts.columns, FACT_COLUMNS, "undernourishment_facts")
    return facts.filter("value != ''").filter(parse_censored("value").isNull())


def join_rate_and_headcount(cleaned_facts: DataFrame) -> DataFrame:
    """Join each rate (``_pct``) to every headcount (``_mil``) with the same area and year."""
    measures = materialize(
        filter_values(cleaned_facts, "item", [RATE_ITEM, HEADCOUNT_ITEM])
    )
    rate, headcount = (
        filter_values(measures, "item", item).drop("item")
        for item in (RATE_ITEM, HEADCOUNT_ITEM)
    )
    return pair_measures(rate, headcount, ["area", "year"], ("_pct", "_mil"))
