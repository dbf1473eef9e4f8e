"""DuckDB SQL reference queries for the fertilizer jobs."""

from grainsight.plans.shared_sql import (
    COUNTRY_GEOMETRIES,
    normalize_area_sql,
    resolve_iso3_sql,
)

KEYED_FACTS = """(
    SELECT *, item AS fertiliser FROM fertilizer_facts
    WHERE area IS NOT NULL AND item IS NOT NULL AND element IS NOT NULL AND year IS NOT NULL)"""

FLOW_MEANS = """
    avg(value) FILTER (element = 'Import Quantity') AS imports,
    avg(value) FILTER (element = 'Export Quantity') AS exports,
    avg(value) FILTER (element = 'Agricultural Use') AS farm_use"""

DEPENDENCE = """
    CASE WHEN imports IS NULL OR exports IS NULL OR coalesce(farm_use, 0) = 0 THEN 0
         ELSE least(100, 100 * greatest(imports - exports, 0) / farm_use) END"""

_AREA_CODES = f"(SELECT area, {resolve_iso3_sql(normalize_area_sql('area'))} AS iso3 FROM (SELECT DISTINCT area FROM fertilizer_facts))"

PAIR_MEANS = f"""(
    SELECT area, fertiliser, iso3, {FLOW_MEANS},
           avg(value) FILTER (element = 'Export Value') AS export_value,
           avg(value) FILTER (element = 'Import Value') AS import_value,
           avg(value) FILTER (element = 'Production') AS production
    FROM {KEYED_FACTS} JOIN {_AREA_CODES} USING (area) WHERE year BETWEEN 2017 AND 2019 GROUP BY ALL)"""

FERTILIZER_BALANCE = f"""
SELECT area, fertiliser, coalesce(name_short, 'not found') AS country, coalesce(iso3, 'not found') AS iso_code,
       coalesce(continent, 'not found') AS continent, farm_use AS ag_use, exports AS export_quantity,
       imports AS import_quantity, export_value, import_value, production
FROM {PAIR_MEANS} LEFT JOIN countries USING (iso3)"""

IMPORT_DEPENDENCE = f"""
SELECT area, fertiliser, coalesce(imports, 0) AS import_quantity, coalesce(exports, 0) AS export_quantity,
       coalesce(farm_use, 0) AS ag_use, coalesce(imports - exports, 0) AS net_import_quantity,
       greatest(net_import_quantity, 0) AS net_import_quantity_adj, {DEPENDENCE} AS dependence
FROM {PAIR_MEANS}"""

DEPENDENCE_MAP = f"""
WITH potash AS (
    SELECT iso3 AS iso_code, {DEPENDENCE} AS dependence FROM {PAIR_MEANS}
    WHERE fertiliser = 'Nutrient potash K2O (total)')
SELECT geom, iso_code, coalesce(name_short, 'not found') AS country, dependence
FROM {COUNTRY_GEOMETRIES} LEFT JOIN potash USING (iso_code) LEFT JOIN countries ON iso3 = iso_code"""

DEPENDENCE_TREND = f"""
WITH windows AS (
    SELECT area, fertiliser, last_year, {FLOW_MEANS}
    FROM (SELECT DISTINCT area, fertiliser, year AS last_year FROM {KEYED_FACTS})
    JOIN {KEYED_FACTS} USING (area, fertiliser) WHERE year BETWEEN last_year - 2 AND last_year GROUP BY ALL)
SELECT area, fertiliser, last_year AS year, {DEPENDENCE} AS dependence,
       imports + exports + farm_use IS NOT NULL AS complete
FROM windows"""

CONTINENT_IMPORT_DEPENDENCE = f"""
SELECT continent, fertiliser, count(*) AS areas, sum(farm_use) AS ag_use,
       sum(least(greatest(imports - exports, 0), farm_use)) AS imported_use, 100 * imported_use / ag_use AS dependence,
       count(*) FILTER (imports - exports >= farm_use) AS fully_dependent
FROM {PAIR_MEANS} JOIN countries USING (iso3)
WHERE imports IS NOT NULL AND exports IS NOT NULL AND farm_use > 0 GROUP BY continent, fertiliser"""

EXPORTER_CONCENTRATION = f"""
WITH by_country AS (
    SELECT fertiliser, iso3, sum(exports) AS sold FROM {PAIR_MEANS} WHERE iso3 IS NOT NULL GROUP BY ALL),
shares AS (SELECT *, 100 * sold / sum(sold) OVER (PARTITION BY fertiliser) AS share FROM by_country WHERE sold > 0)
SELECT fertiliser, count(*) AS exporters, sum(sold) AS total_exports,
       first(iso3 ORDER BY sold DESC, iso3) AS top_exporter,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares GROUP BY fertiliser"""

FERTILIZER_REVISION_UPSERT = f"""
SELECT area, item, element, year, value, flag, fetched_at, min(fetched_at) OVER figure AS first_fetched_at
FROM {KEYED_FACTS} WINDOW figure AS (PARTITION BY area, item, element, year)
QUALIFY row_number() OVER (figure ORDER BY fetched_at DESC, value DESC NULLS LAST, flag DESC NULLS LAST) = 1"""
