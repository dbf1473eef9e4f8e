"""Resolve country codes and free-text names against the country dimension.

The dimension has one row per country: ``iso3``, ``iso2``, ``name_short``, ``name_pattern`` (a
regular expression) and any number of attributes such as ``continent``. It doesn't grow with the data,
so it is collected to the driver, subject to the ``MAX_COUNTRIES`` row limit.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, expr, lit, translate

from grainsight.functions.names import column, quoted, text_literal
from grainsight.operators.columns import with_column_no_pushdown, require_columns
from grainsight.operators.filters import drop_missing, filter_values
from grainsight.operators.joins import lookup

NOT_FOUND = "not found"
MAX_COUNTRIES = 2000

_IDENTIFIER_COLUMNS = ("iso3", "iso2", "name_short")


def filter_countries(
    df: DataFrame,
    countries: DataFrame,
    code_col: str = "iso_code",
    *,
    also: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose code is a country's ``iso3`` or is in ``also``, dropping other aggregates and districts."""
    codes = [
        *(
            iso3
            for (iso3,) in _collect_dimension(countries, ["iso3"])
            if iso3 is not None
        ),
        *also,
    ]
    return df.filter(
        f"{quoted(code_col)} IN ({', '.join(map(text_literal, codes)) or 'NULL'})"
    )


def filter_by_attribute(
    df: DataFrame,
    countries: DataFrame,
    attribute: str,
    values: Collection[str],
    code_col: str = "iso_code",
) -> DataFrame:
    """Keep rows for countries whose ``attribute`` (any dimension column) is in ``values``."""
    require_columns(countries.columns, [attribute], "countries")
    return filter_countries(df, filter_values(countries, attribute, values), code_col)


def convert_code(
    df: DataFrame,
    countries: DataFrame,
    code_col: str,
    output_cols: Mapping[str, str],
    *,
    match_on: Sequence[str] = ("iso3", "iso2"),
    fallback: str | None = None,
) -> DataFrame:
    """Look up country attributes by ``code_col``. ``output_cols`` maps new column names to attributes.

    Codes are matched exactly against the ``match_on`` columns, with earlier columns taking precedence.
    Values that can't be converted are set to ``fallback``. Without a fallback, identifier attributes
    (codes and names) default to the input code, and all other attributes to ``not found``.
    """
    attributes = list(dict.fromkeys(output_cols.values()))
    rows = _collect_dimension(countries, [*match_on, *attributes])
    by_code = {row[name]: row.asDict() for name in reversed(match_on) for row in rows}
    country_structs = pa.array(
        by_code.values(), pa.struct(dict.fromkeys(attributes, pa.string()))
    )
    lookup_table = pa.table(
        {code_col: pa.array(list(by_code), pa.string()), "_country": country_structs}
    )

    def get_default(attribute: str) -> Column:
        if fallback is not None:
            return lit(fallback)
        return column(code_col) if attribute in _IDENTIFIER_COLUMNS else lit(NOT_FOUND)

    output_exprs = {
        name: coalesce(
            expr(f"string(_country.{quoted(attribute)})"), get_default(attribute)
        )
        for name, attribute in output_cols.items()
    }
    return (
        lookup(df, df.sparkSession.createDataFrame(lookup_table), [code_col])
        .withColumns(output_exprs)
        .drop("_country")
    )


def match_names(names_df: DataFrame, countries: DataFrame, name_col: str) -> DataFrame:
    """Add ``matches``, the sorted ``iso3`` codes of all countries whose pattern is found in the name.

    Matching is case-insensitive. All patterns are inlined into one expression, so each is compiled once
    per task and no cross join with the dimension is needed. The input names should be deduplicated.
    """
    patterns = sorted(_collect_dimension(countries, ["iso3", "name_pattern"]))
    match_exprs = (
        f"if({_pattern_match_sql(pattern)}, {text_literal(iso3)}, NULL)"
        for iso3, pattern in patterns
    )
    matches = expr(
        f"array_compact(CAST(array({', '.join(match_exprs)}) AS array<string>))"
    )
    lowercased_df = names_df.withColumn(
        "_folded", translate(column(name_col), ascii_uppercase, ascii_lowercase)
    )
    return with_column_no_pushdown(lowercased_df, "matches", matches).drop("_folded")


def resolve_distinct_names(
    names_df: DataFrame,
    countries: DataFrame,
    name_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Resolve already deduplicated names as in :func:`resolve_name`, and also add ``match_count``."""
    matched_df = match_names(names_df, countries, name_col).selectExpr(
        "* EXCEPT (matches)", "get(matches, 0) AS _iso3", "size(matches) AS match_count"
    )
    return convert_code(
        matched_df,
        countries,
        "_iso3",
        output_cols,
        match_on=["iso3"],
        fallback=NOT_FOUND,
    ).drop("_iso3")


def resolve_name(
    df: DataFrame, countries: DataFrame, name_col: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Look up country attributes by free-text name. ``output_cols`` maps new column names to attributes.

    A name that matches several countries resolves to the lowest ``iso3``; an unmatched or null name
    gives ``not found``. Each distinct name is matched only once, however many rows contain it.
    """
    names_df = drop_missing(df.select(quoted(name_col)), name_col).distinct()
    resolved_df = resolve_distinct_names(
        names_df, countries, name_col, output_cols
    ).drop("match_count")
    return lookup(df, resolved_df, [name_col]).fillna(NOT_FOUND, list(output_cols))


def suggest_country(
    names_df: DataFrame, countries: DataFrame, name_col: str
) -> DataFrame:
    """Suggest the country whose short name has the lowest Levenshtein distance to any comma-separated name part.

    Adds ``distance``, ``suggested_iso`` and ``suggested_name``. Matching is case-insensitive and
    ties are broken by the lowest ``iso3``.
    """
    candidates_sql = ", ".join(
        f"({text_literal(short_name.lower())}, {text_literal(iso3)}, {text_literal(short_name)})"
        for iso3, short_name in sorted(
            _collect_dimension(countries, ["iso3", "name_short"])
        )
    )
    best_match_sql = f"""array_min(transform(
        CAST(array({candidates_sql}) AS array<struct<lowered: string, iso3: string, short: string>>),
        country -> named_struct(
            'distance', array_min(transform(_parts, part -> levenshtein(part, country.lowered))),
            'suggested_iso', country.iso3,
            'suggested_name', country.short)))"""
    parts_sql = f"transform(split({quoted(name_col)}, ','), part -> lower(trim(part))) AS _parts"
    return names_df.selectExpr("*", parts_sql).selectExpr(
        "* EXCEPT (_parts)", f"inline(array({best_match_sql}))"
    )


def _collect_dimension(countries: DataFrame, col_names: Sequence[str]) -> list[Row]:
    """Collect the given country dimension columns to the driver, cast to strings."""
    require_columns(countries.columns, col_names, "countries")
    cast_exprs = (
        f"string({quoted(name)}) AS {quoted(name)}" for name in dict.fromkeys(col_names)
    )
    rows = countries.selectExpr(*cast_exprs).limit(MAX_COUNTRIES + 1).collect()
    if len(rows) > MAX_COUNTRIES:
        raise ValueError(
            f"countries has over {MAX_COUNTRIES} rows; it should have one per country."
        )
    return rows


def _pattern_match_sql(pattern: str) -> str:
    """Build a SQL predicate that searches for ``pattern`` in ``_folded``, the ASCII-lowercased name.

    A substring search is much cheaper than a regular expression, so it is used as a prefilter when
    every alternative in the pattern contains a required literal word.
    """
    if re.fullmatch("[a-z]+", pattern):
        return f"contains(_folded, '{pattern}')"
    regex_sql = f"_folded RLIKE {text_literal('(?iud)' + pattern)}"
    required_text = re.sub(r"\([\w| ]*\)|\.\*|\^", " ", pattern)
    if not re.fullmatch(r"[\w| ]*", required_text):
        return regex_sql
    words = (
        max(re.findall("[a-z]+", alternative), key=len, default="")
        for alternative in required_text.split("|")
    )
    prefilter_sql = " OR ".join(f"contains(_folded, '{word}')" for word in words)
    return f"({prefilter_sql}) AND {regex_sql}"
