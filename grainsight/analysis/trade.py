"""Fertilizer trade metrics: import dependence, export concentration and distinct product counts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from grainsight.datasets.fertilizer import (
    FLOWS,
    AREA_FERTILIZER_KEY,
    YEARS,
    dependence,
    filter_valid_facts,
)
from grainsight.datasets.places import resolve_areas
from grainsight.functions.arithmetic import cap_value, net_floor_zero, percent_of
from grainsight.functions.names import column
from grainsight.operators.aggregates import (
    element_value,
    multi_year_mean,
    pivot_elements,
)
from grainsight.operators.countries import NOT_FOUND
from grainsight.operators.filters import (
    drop_missing,
    filter_not_equal,
    filter_positive,
    filter_range,
    filter_values,
)

# The only area label that would otherwise resolve to the wrong country.
_AREA_RENAMES = {"China, Taiwan Province of": "Taiwan"}

# 2^13 registers keep the standard error of a distinct count near 1%.
_SKETCH_PRECISION = 13


def flow_aggregates() -> list[Column]:
    """Return the ``<flow>_sum`` and ``<flow>_count`` aggregates. Unlike means, these are additive."""
    aggregates = []
    for name, label in FLOWS.items():
        value = element_value(label)
        aggregates += [
            F.sum(value).alias(f"{name}_sum"),
            count(value).alias(f"{name}_count"),
        ]
    return aggregates


def compute_rolling_import_dependence(facts: DataFrame, window_years: int) -> DataFrame:
    """Compute import dependence per area, fertilizer and year from all values in a trailing window."""
    yearly_totals = (
        filter_valid_facts(facts, years=None)
        .groupBy(*AREA_FERTILIZER_KEY, "year")
        .agg(*flow_aggregates())
    )
    window = f"OVER (PARTITION BY area, fertiliser ORDER BY year RANGE {int(window_years) - 1} PRECEDING)"
    mean_exprs = (
        f"try_divide(sum({name}_sum) {window}, sum({name}_count) {window}) AS {name}"
        for name in FLOWS
    )
    has_all_flows = expr(" AND ".join(f"{name} IS NOT NULL" for name in FLOWS))
    flows = yearly_totals.selectExpr(*AREA_FERTILIZER_KEY, "year", *mean_exprs)
    return flows.select(
        *AREA_FERTILIZER_KEY,
        "year",
        dependence().alias("dependence"),
        has_all_flows.alias("complete"),
    )


def compute_continent_import_dependence(
    facts: DataFrame, countries: DataFrame, years: Collection[int] = YEARS
) -> DataFrame:
    """Compute net imports as a percentage of agricultural use per continent and fertilizer.

    Only areas with all three flows and positive use are included. Each area's net imports are capped
    at its own use, so a trading hub's surplus isn't counted against its neighbours' use.
    """
    flows = filter_values(filter_valid_facts(facts, years), "element", FLOWS.values())
    eligible_areas = filter_positive(
        drop_missing(pivot_elements(flows, AREA_FERTILIZER_KEY, FLOWS), *FLOWS),
        "ag_use",
    )
    capped_imports = cap_value(
        net_floor_zero("import_quantity", "export_quantity"), column("ag_use")
    )
    return (
        _filter_resolved_areas(eligible_areas, countries, "continent")
        .groupBy("continent", "fertiliser")
        .agg(
            expr("count(*) AS areas"),
            expr("sum(ag_use) AS ag_use"),
            F.sum(capped_imports).alias("imported_use"),
            percent_of(F.sum(capped_imports), F.sum("ag_use")).alias("dependence"),
            expr(
                "count_if(import_quantity - export_quantity >= ag_use) AS fully_dependent"
            ),
        )
    )


def compute_export_concentration(
    facts: DataFrame, countries: DataFrame, years: Collection[int] = YEARS
) -> DataFrame:
    """Compute the top exporter and the Herfindahl-Hirschman index across countries for each fertilizer."""
    export_facts = filter_values(
        filter_valid_facts(facts, years), "element", FLOWS["export_quantity"]
    )
    exports_by_country = (
        _filter_resolved_areas(
            multi_year_mean(export_facts, AREA_FERTILIZER_KEY, years), countries, "iso3"
        )
        .groupBy("fertiliser", "iso3")
        .agg(expr("sum(value) AS exports"))
    )
    return (
        filter_positive(exports_by_country, "exports")
        .groupBy("fertiliser")
        .agg(
            expr("count(*) AS exporters"),
            expr("sum(exports) AS total_exports"),
            expr("min_by(iso3, (-exports, iso3)) AS top_exporter"),
            expr("100 * (max(exports) / sum(exports)) AS top_share"),
            expr(
                "10000 * (sum(exports * exports) / (sum(exports) * sum(exports))) AS concentration"
            ),
        )
    )


def product_sketches(facts: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of reported products per area and year."""
    # Hash the items because the sketch ignores empty strings. Counting first collapses duplicates with a
    # hash aggregation, whereas building sketches directly for many groups would sort every row.
    return (
        drop_missing(facts, "area", "item", "year", "value")
        .groupBy("area", "year", xxhash64("item").alias("product"))
        .count()
        .groupBy("area", "year")
        .agg(
            expr("sum(count) AS row_count"),
            expr(f"hll_sketch_agg(product, {_SKETCH_PRECISION}) AS sketch"),
        )
    )


def estimate_distinct_products(
    sketches: DataFrame, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Merge the sketches in a year range into a row count and approximate distinct ``products`` per area."""
    return (
        filter_range(sketches, "year", first_year, last_year)
        .groupBy("area")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS products"),
        )
    )


def _filter_resolved_areas(
    summary: DataFrame, countries: DataFrame, attribute: str
) -> DataFrame:
    return filter_not_equal(
        resolve_areas(summary, countries, {attribute: attribute}, _AREA_RENAMES),
        attribute,
        NOT_FOUND,
    )
