"""DuckDB SQL equivalents of the jobs that process all indicator series."""

from grainsight.plans import shared_sql
from grainsight.plans.shared_sql import (
    INCOME_LEVELS,
    INDICATOR_MEANS,
    LATEST_INDICATOR_VALUES,
    COUNTRY_GEOMETRIES,
    OUTLOOK_PARSED_VALUES,
    latest_outlook_value_sql,
    snap_to_zero_sql,
)

_NON_NULL_CELLS = f"(FROM {shared_sql.INDICATOR_PANEL} WHERE value IS NOT NULL)"
_ALL_SERIES = "(SELECT DISTINCT db, series FROM indicator_wide)"

INDICATOR_PANEL = f"SELECT * FROM {shared_sql.INDICATOR_PANEL}"

LATEST_WITH_TIES = f"SELECT * FROM {LATEST_INDICATOR_VALUES}"

TOP_K_PER_SERIES = f"""
WITH chosen AS (
    SELECT *, false AS is_benchmark FROM {LATEST_INDICATOR_VALUES} WHERE iso_code IN (SELECT iso3 FROM countries)
    QUALIFY row_number() OVER (PARTITION BY db, series ORDER BY value DESC, iso_code, country_name) <= 31
    UNION ALL
    SELECT *, true FROM {LATEST_INDICATOR_VALUES} WHERE iso_code = 'SSF')
SELECT db, series,
       row_number() OVER (
           PARTITION BY db, series ORDER BY is_benchmark, value DESC, iso_code, country_name)::int AS position,
       iso_code, country_name, year, value, is_benchmark
FROM chosen"""

FILTER_BY_ATTRIBUTE = f"""
SELECT * FROM {_NON_NULL_CELLS} WHERE iso_code IN (SELECT iso3 FROM countries WHERE continent = 'Africa')"""

ADD_GDP = f"""
SELECT db, series, iso_code, country_name, y2022 AS value,
       total.figure * 1e9 AS gdp, per_person.figure AS gdp_per_capita
FROM indicator_wide
LEFT JOIN {latest_outlook_value_sql("NGDPD")} total USING (iso_code)
LEFT JOIN {latest_outlook_value_sql("NGDPDPC")} per_person USING (iso_code)"""

ADD_INCOME_LEVEL = f"""
SELECT db, series, iso_code, country_name, y2022 AS value, income_level, income_level_agg
FROM indicator_wide LEFT JOIN {INCOME_LEVELS} USING (iso_code)"""

INDICATOR_COVERAGE = f"""
WITH per_country AS (
    SELECT db, series, iso_code, count(DISTINCT year) AS cells, max(year) AS latest FROM {_NON_NULL_CELLS}
    WHERE iso_code IN (SELECT iso3 FROM countries) GROUP BY ALL)
SELECT db, series, count(iso_code) AS countries, coalesce(sum(cells), 0)::bigint AS filled_cells,
       100 * filled_cells / (23 * (SELECT count(*) FROM countries)) AS fill_share, max(latest) AS latest_year,
       count(*) FILTER (latest < 2018) AS stale_countries
FROM {_ALL_SERIES} LEFT JOIN per_country USING (db, series) GROUP BY db, series"""

MAP_COVERAGE_AUDIT = f"""
WITH areas AS (SELECT DISTINCT db, series, iso_code FROM {_NON_NULL_CELLS})
SELECT db, series, count(shape.iso_code) AS mapped,
       (SELECT count(iso_code) FROM {COUNTRY_GEOMETRIES}) - count(shape.iso_code) AS blank_shapes,
       count(areas.iso_code) - count(shape.iso_code) AS lost_areas
FROM {_ALL_SERIES} LEFT JOIN areas USING (db, series) LEFT JOIN {COUNTRY_GEOMETRIES} shape ON shape.iso_code = areas.iso_code
GROUP BY db, series"""

INDICATOR_BY_INCOME_BUCKET = f"""
SELECT db, series, year, income_level_agg, count(*) AS countries,
       {snap_to_zero_sql("avg(value)")} AS mean_value, {snap_to_zero_sql("median(value)")} AS median_value
FROM {INDICATOR_MEANS} JOIN {INCOME_LEVELS} USING (iso_code) GROUP BY ALL"""

INDICATOR_GDP_AS_OF = f"""
WITH gdp AS (FROM {OUTLOOK_PARSED_VALUES} WHERE release_code = '2022_1' AND indicator = 'NGDPDPC')
SELECT m.*, gdp.year AS gdp_year, gdp.value AS gdp_per_capita
FROM {INDICATOR_MEANS} m LEFT JOIN gdp ON gdp.iso_code = m.iso_code AND gdp.year BETWEEN m.year - 4 AND m.year
QUALIFY row_number() OVER (PARTITION BY db, series, m.iso_code, m.year ORDER BY gdp.year DESC, row_id DESC) = 1"""

INDICATOR_GAP_FILL = f"""
WITH years AS (
    SELECT db, series, iso_code, unnest(range(min(year), 2023))::int AS year FROM {INDICATOR_MEANS}
    GROUP BY db, series, iso_code),
neighbours AS (
    SELECT db, series, iso_code, year, max(m.year) OVER back AS y0, last(value IGNORE NULLS) OVER back AS v0,
           min(m.year) OVER ahead AS y1, last(value IGNORE NULLS) OVER ahead AS v1
    FROM years LEFT JOIN {INDICATOR_MEANS} m USING (db, series, iso_code, year)
    WINDOW back AS (PARTITION BY db, series, iso_code ORDER BY year),
           ahead AS (PARTITION BY db, series, iso_code ORDER BY year DESC)),
filled AS (
    SELECT *, CASE WHEN y0 = year THEN 'observed' WHEN y1 IS NULL THEN 'carried' ELSE 'interpolated' END AS method,
           CASE WHEN method = 'interpolated' THEN v0 + (v1 - v0) * (year - y0) / (y1 - y0) ELSE v0 END AS estimate
    FROM neighbours)
SELECT db, series, iso_code, year, {snap_to_zero_sql("estimate")} AS value, method FROM filled"""

INDICATOR_TRENDS = f"""
WITH robust AS (
    SELECT db, series, iso_code, median((b.value - a.value) / (b.year - a.year)) AS pair_slope
    FROM {INDICATOR_MEANS} a JOIN {INDICATOR_MEANS} b USING (db, series, iso_code) WHERE a.year < b.year GROUP BY ALL)
SELECT db, series, iso_code, count(*)::int AS years, min(year) AS first_year, max(year) AS last_year,
       {snap_to_zero_sql("regr_slope(value, year)")} AS slope, {snap_to_zero_sql("any_value(pair_slope)")} AS robust_slope
FROM {INDICATOR_MEANS} JOIN robust USING (db, series, iso_code) GROUP BY ALL"""
