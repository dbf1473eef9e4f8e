"""Parse rows from DataFrames that hold whole text files in a ``body`` column."""

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    get,
    inline,
    lit,
    ltrim,
    posexplode,
    split,
    when,
)

from grainsight.functions.names import quoted
from grainsight.runtime import repartition_small_input

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_csv_lines(
    files_df: DataFrame, fields: Sequence[str], skip_lines: int
) -> DataFrame:
    """Explode ``body`` into one row per CSV line, skipping the first ``skip_lines`` (titles and header).

    Adds ``line_no``, the 1-based line number in the file, and the leading ``fields`` as strings.
    Empty or missing fields are null and extra fields are ignored, so footnotes appear as mostly
    null rows. Multiline records are not supported.
    """
    lines = posexplode(split(ltrim("body", lit(_BYTE_ORDER_MARK)), r"\r?\n"))
    schema = ", ".join(f"{quoted(name)} string" for name in fields)
    # Wrap the parser in a generator so it runs once per line. Spark would inline a regular column into
    # every downstream filter on one of its fields.
    parsed_fields = inline(array(from_csv("_line", schema, {"escape": '"'})))
    return (
        repartition_small_input(files_df)
        .select("*", lines.alias("_index", "_line"))
        .filter(f"_index >= {int(skip_lines)} AND _line != ''")
        .selectExpr("* EXCEPT (body, _index)", "_index + 1 AS line_no")
        .select("*", parsed_fields)
        .drop("_line")
    )


def parse_csv_with_header(files_df: DataFrame, title_lines: int) -> DataFrame:
    """Parse as in :func:`parse_csv_lines`, taking column names from each file's header after ``title_lines``.

    Files are unioned by column name, and a blank name at position ``i`` becomes ``_c<i>``. Only the distinct
    headers are collected to the driver, to build the schema.
    """
    lines = split(ltrim("body", lit(_BYTE_ORDER_MARK)), r"\r?\n", title_lines + 2)
    files_df = files_df.withColumn("_header", get(lines, title_lines)).filter(
        "_header != ''"
    )
    columns_by_header = {
        header: [
            name if name.strip() else f"_c{i}"
            for i, name in enumerate(next(csv.reader([header])))
        ]
        for (header,) in sorted(files_df.select("_header").distinct().collect())
    }
    fields = [
        f"_field_{i}"
        for i in range(max(map(len, columns_by_header.values()), default=1))
    ]
    exprs_by_column = defaultdict(list)
    for header, col_names in columns_by_header.items():
        for name in dict.fromkeys(col_names):
            exprs_by_column[name].append(
                when(col("_header") == header, col(fields[col_names.index(name)]))
            )
    output_exprs = (
        coalesce(*exprs).alias(name) for name, exprs in exprs_by_column.items()
    )
    return (
        parse_csv_lines(files_df, fields, title_lines + 1)
        .select("*", *output_exprs)
        .drop("_header", *fields)
    )
