"""DuckDB SQL reference queries for the single-step extract jobs."""

from grainsight.plans import phases_sql
from grainsight.plans.commodities_sql import INDEX_NAMES
from grainsight.plans.fertilizer_sql import IMPORT_DEPENDENCE, KEYED_FACTS, PAIR_MEANS
from grainsight.plans.nutrition_sql import UNDERNOURISHMENT
from grainsight.plans.phases_sql import (
    EXPORT_LINES,
    FLAT_RECORDS,
    LATEST_RECORDS,
    LATEST_FIRST_ORDER,
)
from grainsight.plans.shared_sql import (
    INDICATOR_MEANS,
    COUNTRY_GEOMETRIES,
    OUTLOOK_RAW_VALUES,
    csv_lines_sql,
)
from grainsight.plans.spending_sql import (
    SPENDING_ROWS,
    SPENDING_AGGREGATES,
    SPENDING_CELLS,
)

FERTILIZER_FIGURES = "SELECT area, element, item, year, value FROM fertilizer_facts"

INDICATOR_YEARS = "SELECT db, series, iso_code, country_name, COLUMNS('y202[0-4]') FROM indicator_wide"

OUTLOOK_WITH_PANEL_NAMES = """
SELECT * RENAME (iso AS iso_code, subject_code AS indicator, subject_descriptor AS indicator_name) FROM outlook_wide"""

OUTLOOK_WITHOUT_NOTES = """
SELECT * EXCLUDE (country_code, country, subject_notes, series_notes, estimates_start_after) FROM outlook_wide"""

# Header row of the price index files.
_INDEX_HEADER = (
    "Date",
    "Food Price Index",
    "Meat",
    "Dairy",
    "Cereals",
    "Oils",
    "Sugar",
)
_INDEX_FIELDS = ", ".join(
    f'f[{i}] AS "{name}"' for i, name in enumerate(_INDEX_HEADER, 1)
)

PRICE_INDEX_COLUMNS = f"SELECT download_id, line_no, {_INDEX_FIELDS} FROM {csv_lines_sql('price_index')} WHERE line_no > 3"

PRICE_INDEX_LOWERCASE_COLUMNS = PRICE_INDEX_COLUMNS.replace(
    _INDEX_FIELDS, _INDEX_FIELDS.lower()
)

INDEX_SHEET_CELLS = f"""
SELECT path, sheet, row_idx, cells[1] AS period,
       {", ".join(f"cells[{position}] AS {name}" for position, name in enumerate(INDEX_NAMES, 2))}
FROM sheet_rows WHERE sheet = 'Monthly Indices' AND row_idx >= 10"""

SPENDING_SHEET_CELLS = f"SELECT * FROM {SPENDING_CELLS}"

ANALYSED_POPULATIONS = f"SELECT record_id, country, analysed FROM {FLAT_RECORDS}"

PHASE_EXPORT_LINES = f"SELECT * FROM {EXPORT_LINES}"

COMPLETE_FERTILIZER_REPORTS = (
    f"SELECT * EXCLUDE (fertiliser) FROM {KEYED_FACTS} WHERE value IS NOT NULL"
)

FERTILIZER_FLOW_REPORTS = """
SELECT * FROM fertilizer_facts
WHERE item = 'Nutrient potash K2O (total)' AND element IN ('Import Quantity', 'Export Quantity', 'Agricultural Use')"""

FERTILIZER_REPORTS_BETWEEN = (
    "SELECT * FROM fertilizer_facts WHERE year BETWEEN 2017 AND 2019"
)

MEASURED_FERTILIZER_REPORTS = (
    "SELECT * FROM fertilizer_facts WHERE value > 0 AND flag IS DISTINCT FROM 'imputed'"
)

COUNTRY_INDICATOR_ROWS = (
    "SELECT * FROM indicator_wide WHERE iso_code IN (SELECT iso3 FROM countries)"
)

LATEST_FEED_RECORDS = f"""
SELECT country, year, to_date, record_id FROM {FLAT_RECORDS} WHERE country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY {LATEST_FIRST_ORDER}) = 1"""

FIRST_FEED_RECORDS = """
SELECT country, record_id, fetched_at FROM phase_records
QUALIFY record_id = min(record_id) OVER (PARTITION BY country)"""

ALL_AREA_FACTS = f"""
SELECT area, item, year::varchar AS year, value, element FROM fertilizer_facts
UNION ALL BY NAME
SELECT * FROM ({UNDERNOURISHMENT})"""

OUTLOOK_CELLS = f"SELECT row_id, release_code, subject_code, iso, year, cell AS value FROM {OUTLOOK_RAW_VALUES}"

PROJECTION_ROWS = phases_sql.projection_rows_sql("true")

FERTILIZER_MEANS = f"""
SELECT area, element, item, avg(value) AS value FROM {KEYED_FACTS} WHERE year BETWEEN 2017 AND 2019 GROUP BY ALL"""

YEARLY_FERTILIZER_BALANCE = f"""
PIVOT {KEYED_FACTS}
ON element IN ('Agricultural Use' AS ag_use, 'Export Quantity' AS export_quantity, 'Import Quantity' AS import_quantity,
               'Export Value' AS export_value, 'Import Value' AS import_value, 'Production' AS production)
USING avg(value) GROUP BY area, item, year"""

FOOD_SHARE_BY_YEAR = (
    f"SELECT year, {SPENDING_AGGREGATES} FROM {SPENDING_ROWS} GROUP BY year"
)

CRISIS_MAP = f"SELECT geom, iso_code, to_date, phase_3plus FROM {COUNTRY_GEOMETRIES} LEFT JOIN {LATEST_RECORDS} USING (iso_code)"

LATEST_VALUES_BY_SIZE = f"""
SELECT * FROM {INDICATOR_MEANS} QUALIFY year = max(year) OVER (PARTITION BY db, series, iso_code)
ORDER BY value DESC, db, series, iso_code"""

LARGEST_NET_IMPORTS = (
    f"{IMPORT_DEPENDENCE} ORDER BY net_import_quantity DESC, area, fertiliser LIMIT 31"
)

LEADING_AREAS = f"""
SELECT area, fertiliser, measure, value,
       row_number() OVER (PARTITION BY fertiliser, measure ORDER BY value DESC, area)::int AS position
FROM {PAIR_MEANS}
UNPIVOT (value FOR measure IN (imports AS import_quantity, exports AS export_quantity, farm_use AS ag_use))
WHERE value > 0 QUALIFY position <= 16"""

HUNGRIEST_AREAS = f"""
WITH chosen AS (
    SELECT year, area, value, area = 'World' AS is_benchmark FROM ({UNDERNOURISHMENT})
    WHERE item = 'Prevalence of undernourishment (percent) (annual value)'
      AND year IS NOT NULL AND area IS NOT NULL AND value IS NOT NULL
    QUALIFY is_benchmark OR row_number() OVER (PARTITION BY year, is_benchmark ORDER BY value DESC, area) <= 31)
SELECT *, row_number() OVER (PARTITION BY year ORDER BY is_benchmark, value DESC, area)::int AS position FROM chosen"""

EXPORT_IMPORT_DEPENDENCE = f"""
SELECT * REPLACE (nullif(area, '') AS area, nullif(fertiliser, '') AS fertiliser) FROM ({IMPORT_DEPENDENCE})"""

EXPORT_PHASE_COUNTS = f"""
SELECT record_id, to_date, phase, people
FROM {FLAT_RECORDS} UNPIVOT INCLUDE NULLS (people FOR phase IN (phase_2, phase_3, phase_4, phase_5, phase_3plus))"""
