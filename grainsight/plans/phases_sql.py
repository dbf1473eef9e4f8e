"""DuckDB SQL implementations of the food insecurity phase jobs."""

from grainsight.plans.shared_sql import (
    csv_lines_sql,
    alias_fields_sql,
    parse_month_label_sql,
    resolve_iso3_sql,
)

FLAT_RECORDS = f"""(
    SELECT r.*, coalesce(c.iso3, r.country) AS iso_code, coalesce(c.name_short, r.country) AS country_name,
           {parse_month_label_sql("period_from")} AS from_date, {parse_month_label_sql("period_to")} AS to_date,
           CASE WHEN contains(title, 'Acute') THEN 'IPC' WHEN title IS NOT NULL THEN 'CH' END AS source,
           phases[1].population AS phase_1, phases[2].population AS phase_2, phases[3].population AS phase_3,
           phases[4].population AS phase_4, phases[5].population AS phase_5,
           phase_3 + phase_4 + phase_5 AS phase_3plus, phase_1 + phase_2 + phase_3plus AS analysed
    FROM phase_records r LEFT JOIN countries c ON c.iso2 = r.country)"""

MEASURABLE_RECORDS = f"(FROM {FLAT_RECORDS} WHERE country IS NOT NULL AND to_date IS NOT NULL AND analysed > 0)"

LATEST_FIRST_ORDER = "year DESC NULLS FIRST, to_date DESC NULLS FIRST, record_id DESC"

LATEST_RECORDS = f"""(
    FROM {FLAT_RECORDS} WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY {LATEST_FIRST_ORDER}) = 1)"""

SNAPSHOT_COLUMNS = "iso_code, country_name, phase_1, phase_2, phase_3, phase_4, phase_5, phase_3plus, from_date, to_date, source"

_VALIDITY_PREDICATE = "to_date >= CASE WHEN source = 'CH' THEN DATE '2022-01-01' ELSE DATE '2022-03-01' END"
_PHASE_COUNT_COLUMNS = "phase_2, phase_3, phase_4, phase_5, phase_3plus"

PHASE_ANALYSES = f"""
SELECT record_id, country AS iso2, iso_code, country_name, from_date, to_date, year, source,
       phase_1, phase_2, phase_3, phase_4, phase_5, condition
FROM {FLAT_RECORDS}"""

PHASE_SNAPSHOT = f"SELECT {SNAPSHOT_COLUMNS} FROM {LATEST_RECORDS}"

PHASE_SNAPSHOT_VALID = f"{PHASE_SNAPSHOT} WHERE {_VALIDITY_PREDICATE}"

FILTER_STILL_VALID = f"""
SELECT record_id, country, source, from_date, to_date, phase_3plus FROM {FLAT_RECORDS} WHERE {_VALIDITY_PREDICATE}"""

PHASE_RANKINGS_LIVE = f"""
SELECT phase, row_number() OVER (PARTITION BY phase ORDER BY people DESC, iso_code)::int AS position,
       iso_code, country_name AS country, people, strftime(from_date, '%b %Y') AS period_start,
       strftime(to_date, '%b %Y') AS period_end, source
FROM {LATEST_RECORDS} UNPIVOT (people FOR phase IN ({_PHASE_COUNT_COLUMNS}))
WHERE people > 0 QUALIFY position <= 16"""

PHASE_REGIONAL_ROLLUP = f"""
WITH latest AS (
    FROM {FLAT_RECORDS} WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY {LATEST_FIRST_ORDER}) = 1),
placed AS (
    SELECT analysed, phase_3plus, coalesce(un_region, 'not found') AS region,
           coalesce(continent, 'not found') AS continent, 'World' AS world
    FROM latest LEFT JOIN countries ON iso2 = country WHERE analysed IS NOT NULL)
SELECT level, area, count(*) AS analyses, sum(p.analysed)::bigint AS analysed,
       sum(p.phase_3plus)::bigint AS phase_3plus, 100 * sum(p.phase_3plus) / nullif(sum(p.analysed), 0) AS crisis_share
FROM placed UNPIVOT (area FOR level IN (region, continent, world)) p GROUP BY level, area"""

PHASE_VALIDITY_BACKFILL = f"""
WITH months AS (
    SELECT unnest(generate_series(min(fetch_month), max(fetch_month), INTERVAL 1 MONTH))::date AS as_of
    FROM (SELECT date_trunc('month', fetched_at) AS fetch_month FROM phase_records)),
latest AS (
    FROM months JOIN {FLAT_RECORDS} ON fetched_at < as_of + INTERVAL 1 MONTH WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, country ORDER BY {LATEST_FIRST_ORDER}) = 1),
kept AS (FROM latest WHERE to_date >= as_of - to_months(CASE WHEN source = 'CH' THEN 5 ELSE 3 END))
SELECT as_of, count(record_id) AS areas, coalesce(sum(phase_3plus), 0)::bigint AS phase_3plus
FROM months LEFT JOIN kept USING (as_of) GROUP BY as_of"""

PHASE_CHANGES = f"""
WITH analyses AS (
    SELECT country, to_date, record_id, phase_3plus, 100 * phase_3plus / analysed AS crisis_share
    FROM {MEASURABLE_RECORDS} QUALIFY record_id = max(record_id) OVER (PARTITION BY country, to_date))
SELECT *, lag(to_date) OVER earlier AS previous_to_date, phase_3plus - lag(phase_3plus) OVER earlier AS people_change,
       crisis_share - lag(crisis_share) OVER earlier AS share_change
FROM analyses WINDOW earlier AS (PARTITION BY country ORDER BY to_date)"""

PHASE_RECORD_VALIDATION = f"""
WITH checked AS (
    SELECT record_id, country, coalesce(country, '') = '' AS no_country, year IS NULL AS no_year,
           title IS NULL AS no_title, from_date IS NULL OR to_date IS NULL AS bad_period,
           to_date < from_date AS reversed_period, coalesce(len(phases), 0) < 5 AS short_phases,
           len([1 FOR entry IN phases[1:5] IF coalesce(entry.population, -1) < 0]) > 0 AS bad_population
    FROM {FLAT_RECORDS})
SELECT record_id, problem, country
FROM checked UNPIVOT (broken FOR problem IN (COLUMNS(* EXCLUDE (record_id, country)))) WHERE broken"""

PHASE_SNAPSHOT_HISTORY = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY year NULLS LAST, to_date NULLS LAST) AS recency
    FROM {FLAT_RECORDS} WHERE country IS NOT NULL),
versions AS (FROM ranked QUALIFY recency = max(recency) OVER (PARTITION BY country ORDER BY record_id))
SELECT country, row_number() OVER feed::int AS version, record_id, lead(record_id) OVER feed AS replaced_by,
       replaced_by IS NULL AS is_current, year, to_date, phase_3plus
FROM versions WINDOW feed AS (PARTITION BY country ORDER BY record_id)"""

EXPORT_LINES = f"""(
    SELECT download_id, url, line_no, {alias_fields_sql("country", *_PHASE_COUNT_COLUMNS.split(", "), "period_start", "period_end", "source")}
    FROM {csv_lines_sql("phase_export")} WHERE line_no > 2)"""

VALID_EXPORT_LINES = f"""(
    SELECT download_id, line_no, country, try_cast(replace(COLUMNS('^phase_.*'), ',', '') AS bigint) AS '\\0',
           period_start, period_end, source
    FROM {EXPORT_LINES}
    WHERE source IS NOT NULL AND regexp_full_match(replace(coalesce(COLUMNS('^phase_'), '0'), ',', ''), '[0-9]+'))"""

PHASE_EXPORT = f"""
SELECT * REPLACE (
    CASE country WHEN 'United Republic of Tanzania' THEN 'Tanzania'
                 WHEN 'Tri-national Central America' THEN 'Central America'
                 WHEN 'Democratic Republic of the Congo' THEN 'DRC'
                 WHEN 'Central African Republic' THEN 'CAR' ELSE country END AS country)
FROM {VALID_EXPORT_LINES}"""

PHASE_RANKINGS_EXPORT = f"""
SELECT download_id, phase,
       row_number() OVER (PARTITION BY download_id, phase ORDER BY people DESC, country, line_no)::int AS position,
       country, people, period_start, period_end, source
FROM ({PHASE_EXPORT}) UNPIVOT (people FOR phase IN ({_PHASE_COUNT_COLUMNS})) QUALIFY position <= 16"""

PHASE_TOTALS = f"""
SELECT download_id, phase, coalesce(sum(n), 0)::bigint AS people, count(n) AS countries
FROM {VALID_EXPORT_LINES} UNPIVOT INCLUDE NULLS (n FOR phase IN (phase_2, phase_3, phase_4, phase_5)) GROUP BY ALL"""

PHASE_EXPORT_RECONCILIATION = f"""
WITH lines AS (SELECT *, {resolve_iso3_sql("country")} AS iso_code FROM {VALID_EXPORT_LINES}),
feed AS (FROM {FLAT_RECORDS} QUALIFY record_id = max(record_id) OVER (PARTITION BY country, period_from, period_to))
SELECT download_id, line_no, l.country, l.iso_code, l.phase_3plus AS export_people, f.phase_3plus AS feed_people,
       CASE WHEN l.iso_code IS NULL THEN 'unresolved' WHEN record_id IS NULL THEN 'no_record'
            WHEN export_people IS NULL OR feed_people IS NULL THEN 'incomplete'
            WHEN export_people = feed_people THEN 'equal' ELSE 'differs' END AS status
FROM lines l LEFT JOIN countries c ON c.iso3 = l.iso_code
LEFT JOIN feed f ON f.country = c.iso2 AND period_from = period_start AND period_to = period_end"""


def projection_rows_sql(predicate: str) -> str:
    """Build a query that unpivots the projection responses matching ``predicate`` into indicator rows."""
    return f"""
WITH answers AS (
    SELECT response_id, CASE WHEN json_valid(body) THEN body::json END AS doc
    FROM population_responses WHERE {predicate}),
arrays AS (SELECT response_id, json_extract(doc, '$[*]') AS items FROM answers WHERE json_type(doc) = 'ARRAY'),
records AS (
    SELECT response_id, generate_subscripts(items, 1)::int AS record_no, unnest(items) AS item FROM arrays
    WHERE len([1 FOR element IN items IF json_type(element) IS DISTINCT FROM 'OBJECT']) = 0),
indicators AS (
    SELECT unnest(['projected_period_dates', 'population']
                  || ['phase' || n || '_population_projected' FOR n IN range(1, 6)]) AS indicator)
SELECT response_id, record_no, indicator, item ->> indicator AS value, item ->> 'country' AS country
FROM records, indicators"""


PROJECTED_POPULATION = projection_rows_sql("year = 2022")
