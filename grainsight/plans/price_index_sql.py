"""DuckDB SQL implementations of the price index and export restriction jobs.

Link extraction only supports pages with simple HTML anchors.
"""

from grainsight.plans.shared_sql import csv_lines_sql, parse_decimal_sql

PAGE_LINKS = r"""(
    WITH anchors AS (
        SELECT *, regexp_extract(body, '<[aA](\s[^>]*)?>CSV</[aA]\s*>', 1) AS attributes
        FROM downloads WHERE dataset = 'price_page'),
    hrefs AS (SELECT *, regexp_extract(attributes, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*'')', 1) AS href FROM anchors)
    SELECT download_id, url, fetched_at,
           'https://stats.example/' || replace(nullif(href, '')[2:-2], '&amp;', '&') AS link
    FROM hrefs)"""

ISO_MONTH = """
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
         THEN try_cast((f[1] || '-01')[:10] AS date) END"""

_INDICES = "food_price_index, meat, dairy, cereals, vegetable_oil, sugar"

_MONTHLY_LINES = f"""(
    SELECT download_id, line_no, url, fetched_at, {ISO_MONTH} AS date,
           {parse_decimal_sql("f[2]")} AS food_price_index, {parse_decimal_sql("f[3]")} AS meat, {parse_decimal_sql("f[4]")} AS dairy,
           {parse_decimal_sql("f[5]")} AS cereals, {parse_decimal_sql("f[6]")} AS vegetable_oil, {parse_decimal_sql("f[7]")} AS sugar
    FROM {csv_lines_sql("price_index")} WHERE line_no > 3 AND date IS NOT NULL)"""

_WEEKLY_LINES = f"""(
    SELECT download_id, line_no, try_cast(f[1] AS int) AS week, {parse_decimal_sql("f[2]")} AS food_price_crisis_2008,
           {parse_decimal_sql("f[3]")} AS covid_19_2020, {parse_decimal_sql("f[4]")} AS war_in_ukraine_2022
    FROM {csv_lines_sql("restrictions")} WHERE line_no > 1 AND regexp_full_match(f[1], ' *-?[0-9]+ *'))"""


def _latest_indices_sql(start_date: str) -> str:
    return f"""
WITH newest AS (
    SELECT download_id FROM downloads
    WHERE dataset = 'price_index' AND body IS NOT NULL AND url IN (SELECT link FROM {PAGE_LINKS})
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, download_id DESC) = 1)
SELECT url, date, {_INDICES}, date AS date_popup
FROM {_MONTHLY_LINES} JOIN newest USING (download_id) WHERE date >= DATE '{start_date}'"""


EXTRACT_LINK = f"SELECT download_id, url, link FROM {PAGE_LINKS}"

FOOD_PRICE_INDEX = f"SELECT * EXCLUDE (fetched_at) FROM {_MONTHLY_LINES}"

PRICE_INDEX_HISTORY = _latest_indices_sql("2000-01-01")

PRICE_INDEX_RECENT = _latest_indices_sql("2010-01-01")

PRICE_INDEX_MERGE = f"""
SELECT url, date, {_INDICES}, download_id FROM {_MONTHLY_LINES}
QUALIFY row_number() OVER (PARTITION BY url, date ORDER BY fetched_at DESC, download_id DESC, line_no DESC) = 1"""

EXPORT_RESTRICTIONS = f"SELECT * EXCLUDE (line_no) FROM {_WEEKLY_LINES}"

RESTRICTION_CRISIS_COMPARISON = f"""
WITH weeks AS (
    SELECT *, food_price_crisis_2008 + covid_19_2020 + war_in_ukraine_2022 IS NOT NULL AS is_common
    FROM {_WEEKLY_LINES} QUALIFY line_no = max(line_no) OVER (PARTITION BY download_id, week))
SELECT download_id, right(crisis, 4)::int AS crisis_year, count(*)::int AS weeks, max(share) AS peak_share,
       first(week ORDER BY share DESC, week) AS peak_week, avg(share) FILTER (is_common) AS common_mean
FROM weeks UNPIVOT (share FOR crisis IN (food_price_crisis_2008, covid_19_2020, war_in_ukraine_2022)) GROUP BY ALL"""
