"""DuckDB SQL implementations of the field-level diagnostic jobs."""

from grainsight.plans.commodities_sql import PRICE_ROWS
from grainsight.plans.fertilizer_sql import PAIR_MEANS
from grainsight.plans.nutrition_sql import CENSORED_VALUE
from grainsight.plans.phases_sql import FLAT_RECORDS
from grainsight.plans.price_index_sql import ISO_MONTH
from grainsight.plans.shared_sql import (
    INCOME_LEVELS,
    OUTLOOK_PARSED_VALUES,
    OUTLOOK_RAW_VALUES,
    parse_comma_decimal_sql,
    csv_lines_sql,
    parse_month_code_sql,
    normalize_area_sql,
)

HUNGER_VALUES = f"SELECT area, item, year, value AS value_text, {CENSORED_VALUE} AS value FROM undernourishment_facts"

EXACT_HUNGER_VALUES = f"""
SELECT * FROM ({HUNGER_VALUES})
WHERE coalesce(trim(value_text, ' '), '') = '' OR value IS NOT NULL AND NOT contains(value_text, '<')"""

OUTLOOK_VALUES = f"SELECT row_id, year, cell, {parse_comma_decimal_sql('cell')} AS value FROM {OUTLOOK_RAW_VALUES}"

PRICE_QUOTES = f"""
SELECT path, row_idx, heading, nullif(cells[place], '..') AS quote
FROM (SELECT *, unnest(names) AS heading, generate_subscripts(names, 1) AS place FROM {PRICE_ROWS})
WHERE place > 1 AND heading != '' QUALIFY place = min(place) OVER (PARTITION BY path, heading)"""

GDP_IN_UNITS = f"SELECT *, value * 1e9 AS gdp FROM {OUTLOOK_PARSED_VALUES} WHERE indicator = 'NGDPD'"

HUNGER_FACTS_WITH_PLAIN_NAMES = (
    f"SELECT {normalize_area_sql('COLUMNS(*)')} FROM undernourishment_facts"
)

AREA_INCOME_BUCKETS = f"""
SELECT * FROM (SELECT DISTINCT iso_code FROM indicator_wide) LEFT JOIN {INCOME_LEVELS} USING (iso_code)"""

ANALYSIS_SOURCES = f"SELECT record_id, title, source FROM {FLAT_RECORDS}"

SHEET_MONTHS = f"SELECT path, sheet, row_idx, cells[1] AS label, {parse_month_code_sql('cells[1]')} AS period FROM sheet_rows"

PRICE_INDEX_DATES = f"""
SELECT download_id, line_no, f[1] AS label, {ISO_MONTH} AS date
FROM {csv_lines_sql("price_index")} WHERE line_no > 3"""

ANALYSIS_ENDS = f"SELECT record_id, period_to, to_date FROM {FLAT_RECORDS}"

ANALYSIS_END_LABELS = (
    f"SELECT *, strftime(to_date, '%b %Y') AS period_end FROM ({ANALYSIS_ENDS})"
)

ANALYSIS_EXPIRY = f"""
SELECT record_id, source, to_date, (to_date + to_months(CASE WHEN source = 'CH' THEN 5 ELSE 3 END))::date AS valid_until
FROM {FLAT_RECORDS}"""

HUNGER_YEARS = """
SELECT area, item, year AS period, CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN try_cast(year AS int) END AS year
FROM undernourishment_facts"""

PHASE_COUNTS = (
    f"SELECT record_id, phase_1, phase_2, phase_3, phase_4, phase_5 FROM {FLAT_RECORDS}"
)

PEOPLE_IN_CRISIS = (
    f"SELECT *, phase_3 + phase_4 + phase_5 AS phase_3plus FROM ({PHASE_COUNTS})"
)

NET_IMPORTS = f"""
SELECT area, fertiliser, imports AS import_quantity, exports AS export_quantity, farm_use AS ag_use,
       CASE WHEN imports < exports THEN 0 ELSE imports - exports END AS net_imports
FROM {PAIR_MEANS}"""

IMPORT_SHARES = (
    f"SELECT *, 100 * net_imports / nullif(ag_use, 0) AS share FROM ({NET_IMPORTS})"
)

FILLED_IMPORT_SHARES = (
    f"SELECT *, coalesce(share, 0) AS filled_share FROM ({IMPORT_SHARES})"
)

CAPPED_IMPORT_SHARES = (
    f"SELECT *, least(filled_share, 100) AS dependence FROM ({FILLED_IMPORT_SHARES})"
)
