"""DuckDB SQL for the models' training and evaluation data. Model fitting itself has no SQL equivalent."""

from grainsight.plans.commodities_sql import MONTHLY_PRICES
from grainsight.plans.phases_sql import PHASE_CHANGES
from grainsight.plans.shared_sql import (
    INDICATOR_MEANS,
    IS_STUNTING,
    latest_outlook_value_sql,
)

STUNTING_CELLS = (
    f"SELECT iso_code, year, value FROM {INDICATOR_MEANS} WHERE {IS_STUNTING}"
)

INCOME_AND_STUNTING_POINTS = f"""
SELECT ln(any_value(figure)) AS x, arg_max(value, year) AS y
FROM ({STUNTING_CELLS}) JOIN {latest_outlook_value_sql("NGDPDPC")} USING (iso_code) WHERE figure > 0 GROUP BY iso_code"""

AREA_PROFILES = f"""
SELECT iso_code,
       arg_max(value, year) FILTER (series = 'SH.STA.STNT.ME.ZS') AS stunting,
       arg_max(value, year) FILTER (series = 'NU.THIN.PC') AS wasting,
       arg_max(value, year) FILTER (series = 'WS.PIPED.PC') AS water,
       arg_max(value, year) FILTER (series = 'PV.POOR.PC') AS poverty
FROM {INDICATOR_MEANS} WHERE db = 2 GROUP BY iso_code HAVING stunting + wasting + water + poverty IS NOT NULL"""

NOWCAST_CASES = f"""
SELECT iso_code, arg_max(value, year) FILTER (year <= 2019) AS baseline, max(value) FILTER (year = 2022) AS actual
FROM ({STUNTING_CELLS}) GROUP BY iso_code HAVING baseline IS NOT NULL"""

FORECAST_CASES = f"""
WITH prices AS {MONTHLY_PRICES}
SELECT path, commodity, now.period, now.price AS actual, before.price AS baseline
FROM prices now JOIN prices before USING (path, commodity)
WHERE before.month_no = now.month_no - 1 AND year(now.period) = 2022"""

WORSENING_CASES = f"""
SELECT country, to_date, share_change > 0 AS worsened FROM ({PHASE_CHANGES}) WHERE share_change IS NOT NULL"""
