"""Fertilizer use and trade data in long format: one row per area, item, element and year."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame

from grainsight.datasets.places import resolve_areas
from grainsight.functions.arithmetic import (
    cap_value,
    fill_non_finite,
    net_floor_zero,
    percent_of,
)
from grainsight.functions.names import column
from grainsight.operators.aggregates import pivot_elements
from grainsight.operators.columns import require_columns, select_strict
from grainsight.operators.filters import drop_missing, filter_values

YEARS = (2017, 2018, 2019)
POTASH = "Nutrient potash K2O (total)"

# Maps column names to the publisher's element labels.
ELEMENTS = {
    "ag_use": "Agricultural Use",
    "export_quantity": "Export Quantity",
    "import_quantity": "Import Quantity",
    "export_value": "Export Value",
    "import_value": "Import Value",
    "production": "Production",
}
FLOWS = {
    name: ELEMENTS[name] for name in ("import_quantity", "export_quantity", "ag_use")
}

FACT_COLUMNS = ("area", "element", "item", "year", "value")
AREA_FERTILIZER_KEY = ("area", "fertiliser")


def filter_valid_facts(
    facts: DataFrame,
    years: Collection[int] | None = YEARS,
    fertilizers: Collection[str] | None = None,
) -> DataFrame:
    """Filter to the given years and fertilizers, drop null keys and rename ``item`` to ``fertiliser``."""
    require_columns(facts.columns, FACT_COLUMNS, "fertilizer_facts")
    filtered_facts = filter_values(
        filter_values(facts, "year", years), "item", fertilizers
    )
    return drop_missing(
        filtered_facts, "area", "item", "element", "year"
    ).withColumnRenamed("item", "fertiliser")


def dependence() -> Column:
    """Compute net imports as a percentage of agricultural use, capped at 100, from the ``FLOWS`` columns.

    Zero use or a missing flow yields 0. Nulls must be filled before capping, or they would become 100.
    """
    import_share = percent_of(
        net_floor_zero("import_quantity", "export_quantity"), "ag_use"
    )
    return cap_value(fill_non_finite(import_share), 100.0)


def compute_balance(
    facts: DataFrame, countries: DataFrame, years: Collection[int] = YEARS
) -> DataFrame:
    """Compute the mean of each element per area and fertilizer, enriched with country attributes."""
    valid_facts = filter_valid_facts(facts, years)
    country_columns = {
        "country": "name_short",
        "iso_code": "iso3",
        "continent": "continent",
    }
    means = resolve_areas(
        pivot_elements(valid_facts, AREA_FERTILIZER_KEY, ELEMENTS),
        countries,
        country_columns,
    )
    return select_strict(means, [*AREA_FERTILIZER_KEY, *country_columns, *ELEMENTS])


def import_dependence(
    facts: DataFrame,
    years: Collection[int] = YEARS,
    fertilizers: Collection[str] | None = None,
) -> DataFrame:
    """Compute mean flows, net imports and :func:`dependence` per area and fertilizer, filling nulls with 0."""
    means = pivot_elements(
        filter_valid_facts(facts, years, fertilizers), AREA_FERTILIZER_KEY, FLOWS
    )
    quantities = {
        **{name: column(name) for name in FLOWS},
        "net_import_quantity": column("import_quantity") - column("export_quantity"),
        "net_import_quantity_adj": net_floor_zero("import_quantity", "export_quantity"),
    }
    filled_quantities = {
        name: fill_non_finite(quantity) for name, quantity in quantities.items()
    }
    return means.withColumns({**filled_quantities, "dependence": dependence()})
