"""Time series, cross-area and correlation analyses of indicators.

Duplicate observations are averaged into a single value, except in :func:`compute_quantiles`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, covar_pop, expr, stddev_pop, try_divide, when

from grainsight.datasets import outlook
from grainsight.datasets.indicators import (
    AREA_SERIES_KEY,
    SERIES_KEY,
    unpivot_non_null_values,
    average_duplicates,
    observations_sql,
    filter_series,
    year_values_sql,
)
from grainsight.datasets.places import add_income_level
from grainsight.functions.arithmetic import snap_to_zero, has_variance
from grainsight.functions.names import column, quoted
from grainsight.operators.aggregates import roll_up
from grainsight.operators.columns import with_column_no_pushdown
from grainsight.operators.filters import drop_missing, filter_values
from grainsight.operators.joins import lookup
from grainsight.operators.reshape import unpivot_years, find_year_columns

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def compute_quantiles(wide: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Compute ``value_count`` and an approximate quantile for each entry in ``quantiles``, per series and year."""
    probabilities_sql = ", ".join(
        f"{float(probability)}D" for probability in quantiles.values()
    )
    agg_template = f"count({{cell}}) AS n, percentile_approx({{cell}}, array({probabilities_sql}), {_QUANTILE_ACCURACY}) AS estimates"
    quantile_exprs = (
        f"value.estimates[{i}] AS {quoted(name)}" for i, name in enumerate(quantiles)
    )
    return _aggregate_by_year(wide, SERIES_KEY, agg_template).selectExpr(
        *SERIES_KEY, "year", "value.n AS value_count", *quantile_exprs
    )


def aggregate_by_income_bucket(wide: DataFrame, income_groups: DataFrame) -> DataFrame:
    """Compute the country count, mean and median per series, year and income bucket.

    An exact median is safe because group size is bounded by the number of economies. Rows are repartitioned by
    the grouping keys first: partial median buffers would also shuffle every value, at about twice the size.
    """
    keys = (*SERIES_KEY, "income_level_agg")
    economies = average_duplicates(
        drop_missing(add_income_level(wide, income_groups), "income_level"),
        (*keys, "iso_code"),
    )
    agg_template = "count({cell}) AS n, avg({cell}) AS mean, median({cell}) AS median"
    # Pin the partition count: AQE coalesces by compressed size, so each task would hold more values in memory.
    num_partitions = int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _aggregate_by_year(
        economies.repartition(num_partitions, *keys), keys, agg_template
    ).select(
        *SERIES_KEY,
        "year",
        "income_level_agg",
        expr("value.n AS countries"),
        snap_to_zero(expr("value.mean")).alias("mean_value"),
        snap_to_zero(expr("value.median")).alias("median_value"),
    )


def fill_gaps(wide: DataFrame) -> DataFrame:
    """Return a value for every year from an area's first observation onward.

    Gaps between observations are linearly interpolated, and trailing gaps are forward-filled.
    """
    last_year = max(find_year_columns(wide, "indicator_wide"))
    # Explode each observation into its own year plus any missing years before the next observation.
    return (
        with_column_no_pushdown(
            average_duplicates(wide), "points", expr(observations_sql(wide))
        )
        .selectExpr(*AREA_SERIES_KEY, "points", "posexplode(points) AS (place, point)")
        .selectExpr(*AREA_SERIES_KEY, "point", "get(points, place + 1) AS next")
        .selectExpr(
            "*",
            f"explode(sequence(point.year, coalesce(next.year - 1, {last_year}))) AS year",
        )
        .selectExpr(
            "*",
            "(next.value - point.value) * (year - point.year) / (next.year - point.year) AS rise",
        )
        .selectExpr(
            *AREA_SERIES_KEY,
            "year",
            "point.value + coalesce(rise, 0) AS value",
            """CASE WHEN year = point.year THEN 'observed'
                    WHEN next IS NULL THEN 'carried'
                    ELSE 'interpolated' END AS method""",
        )
        .withColumn("value", snap_to_zero("value"))
    )


def join_gdp_as_of_year(
    wide: DataFrame, outlook_wide: DataFrame, release: str, max_age: int
) -> DataFrame:
    """As-of join each observation to its area's latest GDP per capita, looking back up to ``max_age`` years.

    Each area's GDP values are packed into one array, so ``iso_code`` is the only join key and the join runs
    before the years are unpivoted.
    """
    year_columns = find_year_columns(wide, "indicator_wide")
    start_year = min(year_columns) - max_age
    end_year = max(year_columns)
    yearly_gdp_exprs = (
        f"max_by(value, if(year = {year}, row_id, NULL))"
        for year in range(start_year, end_year + 1)
    )
    gdp = (
        outlook.extract_observations(
            outlook.filter_gdp_rows(outlook_wide, ["gdp_per_capita"], release),
            start_year,
            end_year,
        )
        .groupBy("iso_code")
        .agg(expr(f"array({', '.join(yearly_gdp_exprs)}) AS gdp"))
    )
    lookback_cases = " ".join(
        f"WHEN gdp[year - {start_year + age}] IS NOT NULL THEN year - {age}"
        for age in range(max_age + 1)
    )
    return (
        unpivot_non_null_values(
            lookup(average_duplicates(wide), gdp, ["iso_code"]),
            (*AREA_SERIES_KEY, "gdp"),
        )
        .selectExpr("*", f"CASE {lookback_cases} END AS gdp_year")
        .selectExpr("* EXCEPT (gdp)", f"gdp[gdp_year - {start_year}] AS gdp_per_capita")
    )


def compute_series_correlations(wide: DataFrame, series: str, db: int) -> DataFrame:
    """Compute the Pearson correlation between ``series`` and every other series over shared areas and years."""
    target = average_duplicates(
        filter_series(wide, series, db), ["iso_code"]
    ).selectExpr("iso_code", f"{year_values_sql(wide)} AS y")
    other_series = wide.filter((column("db") != db) | (column("series") != series))
    non_null_pairs_sql = (
        "filter(arrays_zip(x, y), p -> p.x IS NOT NULL AND p.y IS NOT NULL)"
    )
    # In ANSI mode, Spark's built-in ``corr`` fails the job on a constant series.
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlation = when(has_variance("x") & has_variance("y"), pearson)
    return (
        lookup(
            average_duplicates(other_series).selectExpr(
                *AREA_SERIES_KEY, f"{year_values_sql(wide)} AS x"
            ),
            target,
            ["iso_code"],
            "inner",
        )
        .selectExpr(*SERIES_KEY, f"posexplode({non_null_pairs_sql}) AS (place, p)")
        .selectExpr(*SERIES_KEY, "place", "p.*")
        .groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS pairs"),
            expr("count_if(place = 0) AS areas"),
            correlation.alias("correlation"),
        )
        .withColumn("correlation", snap_to_zero("correlation"))
    )


def roll_up_districts(
    wide: DataFrame,
    countries: DataFrame,
    rate_series: str,
    population_series: str,
    db: int,
) -> DataFrame:
    """Roll up district rates to yearly population-weighted means at country, continent and world level.

    District codes have the form ``<iso3>.<suffix>``. ``population_series`` provides the weights.
    """
    district_rows = filter_values(
        wide, "series", [rate_series, population_series]
    ).filter(f"db = {int(db)} AND contains(iso_code, '.')")
    mean_exprs = (
        avg(when(column("series") == code, column("value"))).alias(name)
        for name, code in (("rate", rate_series), ("population", population_series))
    )
    districts = (
        unpivot_non_null_values(district_rows, ["series", "iso_code"])
        .groupBy("iso_code", "year")
        .agg(*mean_exprs)
        .filter("rate IS NOT NULL AND population > 0")
        .selectExpr("*", "substring_index(iso_code, '.', 1) AS iso3")
    )
    with_continent = lookup(
        districts, countries.select("iso3", "continent"), ["iso3"], "inner"
    )
    measures = (
        "count(*) AS districts",
        "sum(population) AS population",
        "sum(rate * population) / sum(population) AS rate",
    )
    levels = {"country": "iso3", "continent": "continent"}
    return roll_up(
        with_continent, levels, [expr(measure) for measure in measures], by=["year"]
    )


def _aggregate_by_year(
    wide: DataFrame, keys: tuple[str, ...], agg_template: str
) -> DataFrame:
    """Aggregate each year column by ``keys`` and unpivot the results into a ``value`` struct.

    ``agg_template`` lists SQL aggregates over the ``{cell}`` placeholder, starting with a count named ``n``.
    Rows with a count of zero are dropped.
    """
    agg_exprs = (
        expr(f"struct({agg_template.format(cell=quoted(name))}) AS {quoted(name)}")
        for name in find_year_columns(wide, "indicator_wide").values()
    )
    return unpivot_years(wide.groupBy(*keys).agg(*agg_exprs), keys).filter(
        "value.n > 0"
    )
