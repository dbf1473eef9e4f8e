"""DuckDB SQL equivalents of the stunting and undernourishment jobs."""

from grainsight.plans.indicators_sql import TOP_K_PER_SERIES
from grainsight.plans.shared_sql import (
    INDICATOR_MEANS,
    INDICATOR_PANEL,
    IS_STUNTING,
    LATEST_INDICATOR_VALUES,
    COUNTRY_GEOMETRIES,
    parse_comma_decimal_sql,
    latest_outlook_value_sql,
    normalize_area_sql,
    snap_to_zero_sql,
)

_LATEST_STUNTING = f"(SELECT iso_code, country_name, year, value FROM {LATEST_INDICATOR_VALUES} WHERE {IS_STUNTING})"

STUNTING_PANEL = f"""
SELECT iso_code, country_name, year, value FROM {INDICATOR_PANEL} WHERE {IS_STUNTING} AND value IS NOT NULL"""

STUNTING_RANKING = f"SELECT position, iso_code, country_name, year, value FROM ({TOP_K_PER_SERIES}) WHERE {IS_STUNTING}"

STUNTING_MAP = (
    f"SELECT * FROM {COUNTRY_GEOMETRIES} LEFT JOIN {_LATEST_STUNTING} USING (iso_code)"
)

STUNTING_VS_GDP = f"""
SELECT iso_code, country_name, year, value, figure AS gdp_per_capita,
       CASE WHEN continent = 'Africa' THEN continent END AS continent
FROM {_LATEST_STUNTING} JOIN {latest_outlook_value_sql("NGDPDPC")} USING (iso_code) JOIN countries ON iso3 = iso_code"""

STUNTING_CORRELATES = f"""
WITH target AS (SELECT iso_code, year, value AS stunting FROM {INDICATOR_MEANS} WHERE {IS_STUNTING})
SELECT db, series, count(*) AS pairs, count(DISTINCT iso_code) AS areas,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT stunting) > 1
            THEN {snap_to_zero_sql("corr(value, stunting)")} END AS correlation
FROM {INDICATOR_MEANS} JOIN target USING (iso_code, year) WHERE NOT ({IS_STUNTING}) GROUP BY ALL"""

DISTRICT_STUNTING_ROLLUP = f"""
WITH rates AS (SELECT iso_code, year, value AS rate FROM {INDICATOR_MEANS} WHERE {IS_STUNTING}),
sizes AS (SELECT iso_code, year, value AS people FROM {INDICATOR_MEANS} WHERE db = 2 AND series = 'DM.PPL.ALL'),
districts AS (
    SELECT year, rate, people, iso3 AS country, continent, 'World' AS world
    FROM rates JOIN sizes USING (iso_code, year) JOIN countries ON iso3 = split_part(iso_code, '.', 1)
    WHERE people > 0 AND contains(iso_code, '.'))
SELECT level, area, year, count(*) AS districts, sum(people) AS population, sum(rate * people) / sum(people) AS stunting
FROM districts UNPIVOT (area FOR level IN (country, continent, world)) GROUP BY ALL"""

CENSORED_VALUE = parse_comma_decimal_sql("replace(value, '<', '')")

UNDERNOURISHMENT = f"""
WITH parsed AS (SELECT *, {CENSORED_VALUE} AS number, nullif(value, '') AS value_text FROM undernourishment_facts)
SELECT {normalize_area_sql("area")} AS area, item, year, number AS value, value_text FROM parsed
WHERE value_text IS NULL OR number IS NOT NULL"""

PAIR_MEASURES = f"""
WITH facts AS ({UNDERNOURISHMENT})
SELECT pct.area, pct.year, pct.value AS value_pct, pct.value_text AS value_text_pct,
       mil.value AS value_mil, mil.value_text AS value_text_mil
FROM facts pct JOIN facts mil ON pct.area IS NOT DISTINCT FROM mil.area AND pct.year IS NOT DISTINCT FROM mil.year
WHERE pct.item = 'Prevalence of undernourishment (percent) (annual value)'
  AND mil.item = 'Number of people undernourished (million) (annual value)'"""

UNDERNOURISHMENT_TREND = f"SELECT * FROM ({PAIR_MEASURES}) WHERE area = 'World'"

CSV_FANOUT_ROUND_TRIP = """
SELECT nullif(area, '') AS area, nullif(item, '') AS item, nullif(year, '') AS year, nullif(value, '') AS value,
       nullif(unit, '') AS unit, nullif(note, '') AS note
FROM undernourishment_facts"""
