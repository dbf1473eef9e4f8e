"""DuckDB SQL implementations of the household spending jobs."""

from grainsight.plans.shared_sql import (
    INCOME_LEVELS,
    parse_decimal_sql,
    latest_outlook_value_sql,
    resolve_iso3_sql,
)

SPENDING_CELLS = """(
    SELECT path, sheet, r.row_idx, r.cells[1] AS label,
           r.cells[list_position(names, 'Expenditure on food2')] AS food_exp,
           r.cells[list_position(names, 'Consumer expenditures3')] AS total_cons_exp
    FROM sheet_rows r
    LEFT JOIN (SELECT path, sheet, cells AS names FROM sheet_rows WHERE row_idx = 2) USING (path, sheet)
    WHERE regexp_full_match(sheet, '[0-9]{4}') AND r.row_idx >= 3)"""

SPENDING_ROWS = f"""(
    SELECT try_cast(sheet AS int) AS year, label AS country, {parse_decimal_sql("food_exp")} AS food,
           {parse_decimal_sql("total_cons_exp")} AS total
    FROM {SPENDING_CELLS} WHERE label != '' AND food IS NOT NULL AND total IS NOT NULL)"""

SPENDING_AGGREGATES = "sum(food) AS food_exp, sum(total) AS total_cons_exp, 100 * sum(food) / nullif(sum(total), 0) AS avg_share"

_RESOLVED_ROWS = f"""(
    WITH codes AS (SELECT country, {resolve_iso3_sql("country")} AS iso3 FROM (SELECT DISTINCT country FROM {SPENDING_ROWS}))
    SELECT country, coalesce(iso3, 'not found') AS iso_code, coalesce(continent, 'not found') AS continent, food, total
    FROM {SPENDING_ROWS} JOIN codes USING (country) LEFT JOIN countries USING (iso3) WHERE year BETWEEN 2018 AND 2020)"""

FOOD_SPENDING = f"SELECT country, iso_code, continent, {SPENDING_AGGREGATES} FROM {_RESOLVED_ROWS} GROUP BY ALL"

FOOD_SPENDING_BY_COUNTRY = f"""
SELECT iso_code, continent, count(DISTINCT country) AS spellings, {SPENDING_AGGREGATES} FROM {_RESOLVED_ROWS} GROUP BY ALL"""

FOOD_SHARE_VS_INCOME = f"""
SELECT s.*, figure AS gdp_per_capita, income_level, income_level_agg
FROM ({FOOD_SPENDING}) s
LEFT JOIN {latest_outlook_value_sql("NGDPDPC")} USING (iso_code) LEFT JOIN {INCOME_LEVELS} USING (iso_code)"""

FOOD_SHARE_CURVE = f"""
WITH points AS (SELECT year, ln(total) AS x, 100 * food / total AS y FROM {SPENDING_ROWS} WHERE total > 0)
SELECT year, count(*) AS observations,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY year"""
