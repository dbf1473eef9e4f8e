"""DuckDB SQL reference queries for the country jobs."""

from grainsight.plans.phases_sql import FLAT_RECORDS, LATEST_FIRST_ORDER
from grainsight.plans.shared_sql import (
    INCOME_LEVELS,
    IS_STUNTING,
    LATEST_INDICATOR_VALUES,
    latest_outlook_value_sql,
)

RESOLVE_NAME = """
WITH names AS (
    SELECT area AS name, count(*) AS row_count
    FROM (SELECT area FROM undernourishment_facts UNION ALL SELECT area FROM fertilizer_facts)
    WHERE area IS NOT NULL GROUP BY area),
matched AS (
    SELECT name, row_count, min(c.iso3) AS iso3, count(c.iso3)::int AS match_count
    FROM names LEFT JOIN countries c ON regexp_matches(name, '(?i)' || name_pattern) GROUP BY ALL)
SELECT name, coalesce(iso3, 'not found') AS iso_code, coalesce(name_short, 'not found') AS name_short,
       coalesce(continent, 'not found') AS continent, match_count, row_count
FROM matched LEFT JOIN countries USING (iso3)"""

CONVERT_CODE = """
WITH codes AS (
    SELECT code, count(*) AS row_count
    FROM (SELECT country AS code FROM phase_records UNION ALL SELECT iso_code FROM indicator_wide)
    WHERE code IS NOT NULL GROUP BY code)
SELECT code, coalesce(three.iso3, two.iso3, code) AS iso_code,
       coalesce(three.name_short, two.name_short, code) AS name_short,
       coalesce(three.continent, two.continent, 'not found') AS continent, row_count
FROM codes LEFT JOIN countries three ON three.iso3 = code LEFT JOIN countries two ON two.iso2 = code"""

COUNTRY_PROFILE = f"""
WITH rates AS (
    SELECT iso_code, year AS stunting_year, avg(value) AS stunting
    FROM {LATEST_INDICATOR_VALUES} WHERE {IS_STUNTING} GROUP BY ALL),
crisis AS (
    SELECT country AS iso2, phase_3plus FROM {FLAT_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY {LATEST_FIRST_ORDER}) = 1)
SELECT iso_code, name_short AS country, continent, stunting_year, stunting, figure AS gdp_per_capita, income_level,
       phase_3plus
FROM (SELECT *, iso3 AS iso_code FROM countries)
LEFT JOIN rates USING (iso_code) LEFT JOIN {latest_outlook_value_sql("NGDPDPC")} USING (iso_code)
LEFT JOIN {INCOME_LEVELS} USING (iso_code) LEFT JOIN crisis USING (iso2)"""
