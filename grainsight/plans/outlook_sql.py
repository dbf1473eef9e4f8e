"""DuckDB SQL equivalents of the economic outlook jobs."""

from grainsight.plans.shared_sql import (
    OUTLOOK_PARSED_VALUES,
    OUTLOOK_RAW_VALUES,
    parse_comma_decimal_sql,
)

OUTLOOK_PANEL = f"""
SELECT row_id, year, iso_code, indicator, subject_descriptor AS indicator_name, units, scale,
       {parse_comma_decimal_sql("cell")} AS value
FROM {OUTLOOK_RAW_VALUES} WHERE release_code = '2022_1' AND (iso_code IS NOT NULL OR indicator IS NOT NULL)"""

AS_OF_YEAR = f"""
SELECT * FROM {OUTLOOK_PARSED_VALUES} WHERE year BETWEEN 2018 AND 2022
QUALIFY year = max(year) OVER (PARTITION BY release_code, indicator, iso_code)"""

GDP_LATEST = f"""
SELECT iso_code, if(indicator = 'NGDPD', 'gdp', 'gdp_per_capita') AS measure, year,
       if(indicator = 'NGDPD', value * 1e9, value) AS value
FROM ({AS_OF_YEAR}) WHERE release_code = '2022_1' AND indicator IN ('NGDPD', 'NGDPDPC')"""

OUTLOOK_REVISIONS = f"""
WITH figures AS (
    FROM {OUTLOOK_PARSED_VALUES} QUALIFY row_id = max(row_id) OVER (PARTITION BY release_code, iso_code, indicator, year))
SELECT iso_code, indicator, year, release_code, lag(release_code) OVER releases AS previous_release,
       lag(value) OVER releases AS previous_value, value, value - previous_value AS revision
FROM figures WINDOW releases AS (PARTITION BY iso_code, indicator, year ORDER BY release_code)
QUALIFY value != previous_value"""

OUTLOOK_RELEASE_UPSERT = f"""
SELECT iso_code, indicator, year, last(f.value ORDER BY f.release_code, row_id) AS value,
       max(f.release_code) AS release_code, min(f.release_code) AS first_release
FROM {OUTLOOK_PARSED_VALUES} f GROUP BY ALL"""
