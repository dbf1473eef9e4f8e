"""DuckDB SQL expressions and subqueries shared across jobs."""


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a plain decimal string as a double, yielding null for other input."""
    return rf"CASE WHEN regexp_full_match({expr}, ' *-?[0-9]+(\.[0-9]+)? *') THEN try_cast({expr} AS double) END"


def parse_comma_decimal_sql(expr: str) -> str:
    """Build SQL that strips commas from a string and parses the result as a plain decimal."""
    return parse_decimal_sql(f"replace({expr}, ',', '')")


def parse_month_label_sql(expr: str) -> str:
    """Build SQL that parses a month label such as ``Nov 2022`` as a date."""
    return f"if(regexp_full_match({expr}, '[A-Za-z]{{3}} [0-9]{{4}}'), try_strptime({expr}, '%b %Y')::date, NULL)"


def parse_month_code_sql(expr: str) -> str:
    """Build SQL that parses a month code such as ``2010M01`` as a date."""
    return f"if(regexp_full_match({expr}, '[0-9]{{4}}M[0-9]{{2}}'), try_strptime({expr}, '%YM%m')::date, NULL)"


def snap_to_zero_sql(expr: str) -> str:
    """Build SQL that replaces a number with 0 if its absolute value is below 1e-9."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def resolve_iso3_sql(name_expr: str) -> str:
    """Build SQL that resolves a country name to the lowest ``iso3`` whose name pattern matches it."""
    return f"(SELECT min(known.iso3) FROM countries known WHERE regexp_matches({name_expr}, '(?i)' || known.name_pattern))"


def normalize_area_sql(area_expr: str) -> str:
    """Build SQL that normalizes the area labels for mainland China and Taiwan."""
    return f"""
    CASE {area_expr} WHEN 'China, mainland' THEN 'China' WHEN 'China, Taiwan Province of' THEN 'Taiwan' ELSE {area_expr} END"""


def csv_lines_sql(dataset: str) -> str:
    """Build a subquery that parses each non-empty CSV line of a dataset into a field list ``f``.

    Empty fields become null.
    """
    return rf"""(
    WITH lines AS (
        SELECT download_id, url, fetched_at, generate_subscripts(parts, 1)::int AS line_no, unnest(parts) AS line
        FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS parts FROM downloads WHERE dataset = '{dataset}'))
    SELECT *, [nullif(if(text[1] = '"', replace(text[2:-2], '""', '"'), text), '')
               FOR text IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM lines WHERE line != '')"""


def alias_fields_sql(*aliases: str) -> str:
    """Build a select list that assigns ``aliases`` to the leading fields from :func:`csv_lines_sql`."""
    return ", ".join(f"f[{index}] AS {alias}" for index, alias in enumerate(aliases, 1))


INDICATOR_PANEL = """(
    SELECT db, series, iso_code, country_name, header[2:]::int AS year, value
    FROM indicator_wide UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^y[0-9]{4}$'))))"""

INDICATOR_MEANS = f"""(
    SELECT db, series, iso_code, year, avg(value) AS value FROM {INDICATOR_PANEL}
    WHERE iso_code IS NOT NULL AND value IS NOT NULL GROUP BY ALL)"""

LATEST_INDICATOR_VALUES = f"""(
    FROM {INDICATOR_PANEL} WHERE iso_code IS NOT NULL AND value IS NOT NULL
    QUALIFY year = max(year) OVER (PARTITION BY db, series, iso_code))"""

IS_STUNTING = "db = 2 AND series = 'SH.STA.STNT.ME.ZS'"

OUTLOOK_RAW_VALUES = """(
    SELECT *, iso AS iso_code, subject_code AS indicator, header[2:]::int AS year
    FROM outlook_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^y[0-9]{4}$'))))"""

OUTLOOK_PARSED_VALUES = f"""(
    SELECT row_id, release_code, indicator, iso_code, year, {parse_comma_decimal_sql("cell")} AS value FROM {OUTLOOK_RAW_VALUES}
    WHERE iso_code IS NOT NULL AND indicator IS NOT NULL AND value IS NOT NULL)"""


def latest_outlook_value_sql(subject_code: str) -> str:
    """Build a subquery for each area's latest 2018-2022 value of a subject in the spring 2022 outlook."""
    return f"""(
        SELECT iso_code, value AS figure FROM {OUTLOOK_PARSED_VALUES}
        WHERE release_code = '2022_1' AND indicator = '{subject_code}' AND year BETWEEN 2018 AND 2022
        QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY year DESC, row_id DESC) = 1)"""


INCOME_LEVELS = """(
    SELECT code AS iso_code, arg_max(income_group, pos) AS income_level,
           CASE WHEN income_level IN ('Low income', 'Lower middle income') THEN 'Low/lower middle income'
                WHEN income_level IN ('High income', 'Upper middle income') THEN 'High/higher middle income'
                ELSE income_level END AS income_level_agg
    FROM income_groups WHERE income_group IS NOT NULL GROUP BY code)"""

COUNTRY_GEOMETRIES = """(
    SELECT geom, iso_code FROM map_shapes WHERE pos > (SELECT min(pos) FROM map_shapes)
    QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY pos) = 1)"""
