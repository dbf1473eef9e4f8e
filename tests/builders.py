"""Test helpers for building small input tables, files and workbooks."""

import io
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
INDICATOR_YEARS = range(2000, 2023)
OUTLOOK_YEARS = range(2014, 2028)
NOON = datetime(2022, 6, 1, 12)
STUNTING = "SH.STA.STNT.ME.ZS"
POTASH = "Nutrient potash K2O (total)"


def _string_fields(names: str) -> dict:
    return dict.fromkeys(names.split(), _TEXT)


SCHEMAS = {
    "countries": _string_fields(
        "iso3 iso2 name_short name_pattern continent un_region"
    ),
    "income_groups": {"pos": _LONG, **_string_fields("code income_group")},
    "map_shapes": {"pos": _LONG, **_string_fields("geom iso_code")},
    "fertilizer_facts": {
        **_string_fields("area element item"),
        "year": _INT,
        "value": _DOUBLE,
        "flag": _TEXT,
        "fetched_at": _TIME,
    },
    "undernourishment_facts": _string_fields("area item year value unit note"),
    "indicator_wide": {
        "db": _INT,
        **_string_fields("series iso_code country_name"),
        **{f"y{year}": _DOUBLE for year in INDICATOR_YEARS},
    },
    "outlook_wide": {
        "row_id": _LONG,
        **_string_fields(
            "release_code country_code iso subject_code country subject_descriptor subject_notes"
        ),
        **_string_fields("units scale series_notes"),
        **{f"y{year}": _TEXT for year in OUTLOOK_YEARS},
        "estimates_start_after": _TEXT,
    },
    "phase_records": {
        "record_id": _LONG,
        "fetched_at": _TIME,
        **_string_fields("country period_from period_to"),
        "year": _INT,
        **_string_fields("title condition"),
        "phases": pa.list_(pa.struct({"population": _LONG})),
    },
    "population_responses": {"response_id": _LONG, "year": _INT, "body": _TEXT},
    "downloads": {
        "download_id": _LONG,
        **_string_fields("dataset url"),
        "fetched_at": _TIME,
        "body": _TEXT,
    },
    "sheet_rows": {
        **_string_fields("path sheet"),
        "row_idx": _INT,
        "cells": pa.list_(_TEXT),
    },
    "workbooks": {"path": _TEXT, "content": pa.binary()},
}

# The countries are fictional, except for three that the jobs special-case.
COUNTRIES = [
    ("ALD", "AL", "Aldora", "aldor", "Africa", "East"),
    ("BEV", "NA", "Bévania", "b(e|é)van", "Africa", None),
    ("CAF", "CF", "Central African Republic", "central.*afric", "Africa", "Middle"),
    ("CHN", "CN", "China", "china", "Asia", "East"),
    ("DUN", "DU", "Dunholm Islands", "dunholm.*isl|^ostrel", "Oceania", "Islands"),
    ("TWN", "TW", "Taiwan", "taiwan", "Asia", "East"),
]


def write_rows(path: Path | str, table_name: str, rows: list) -> None:
    """Write rows of an input table to one Parquet file. Rows are dicts, or tuples of leading columns."""
    schema = pa.schema(SCHEMAS[table_name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write each keyword argument's rows as the input table of that name, and return the directory."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_files(base_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write files at paths relative to ``base_dir``, preserving line endings."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def indicator(
    iso_code: str | None, values: dict[int, float], series: str = STUNTING, db: int = 2
) -> dict:
    """Build an ``indicator_wide`` row."""
    cells = {f"y{year}": value for year, value in values.items()}
    return {
        "db": db,
        "series": series,
        "iso_code": iso_code,
        "country_name": iso_code,
        **cells,
    }


def make_feed_record(
    record_id: int,
    country: str | None,
    year: int | None,
    period_to: str | None,
    **overrides,
) -> dict:
    """Build a ``phase_records`` row. Pass ``counts`` to set the populations of the five phases."""
    phases = [
        {"population": count} for count in overrides.pop("counts", (50, 30, 10, 5, 0))
    ]
    record = {
        "record_id": record_id,
        "fetched_at": NOON,
        "country": country,
        "year": year,
        "phases": phases,
    }
    return {
        **record,
        "period_from": "Jan 2017",
        "period_to": period_to,
        "title": "Acute",
        **overrides,
    }


def sheet(path: str, name: str, rows: list[list]) -> list[tuple]:
    """Build the ``sheet_rows`` rows for one sheet."""
    return [(path, name, row_idx, cells) for row_idx, cells in enumerate(rows)]


def make_price_sheet_cells(
    prices: dict[str, list], first_year: int = 2015
) -> list[list]:
    """Build a price sheet with one column per commodity and one row per month. ``None`` marks a missing price."""
    monthly_rows = (
        [
            f"{first_year + i // 12}M{i % 12 + 1:02d}",
            *(".." if price is None else f"{price:.4f}" for price in month_prices),
        ]
        for i, month_prices in enumerate(zip(*prices.values()))
    )
    return [
        ["Prices"],
        [],
        [],
        [],
        [None, *prices],
        [None, *["(per tonne)"] * len(prices)],
        [],
        *monthly_rows,
    ]


def make_workbook(
    sheets: dict[str, list[list] | str], shared_strings: str = ""
) -> bytes:
    """Build an ``.xlsx`` file in memory. Each sheet is given as rows of inline strings or as raw row XML."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    relationships = [
        f'<Relationship Id="strings" Type="{rels_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    ]
    sheet_elements = []
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, (name, rows) in enumerate(sheets.items()):
            part_path = f"worksheets/sheet{len(sheets) - i}.xml"
            relationships.append(
                f'<Relationship Id="r{i}" Type="{rels_ns}/worksheet" Target="{part_path}"/>'
            )
            sheet_elements.append(
                f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="r{i}"/>'
            )
            rows_xml = rows if isinstance(rows, str) else "".join(map(_row_xml, rows))
            archive.writestr(
                f"xl/{part_path}",
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
        workbook_xml = f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{"".join(sheet_elements)}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(relationships)}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_xmlns}>{shared_strings}</sst>"
        )
    return buffer.getvalue()


def _row_xml(cells: list) -> str:
    xml = (
        (
            "<c/>"
            if cell is None
            else f'<c t="inlineStr"><is><t>{escape(cell)}</t></is></c>'
        )
        for cell in cells
    )
    return f"<row>{''.join(xml)}</row>"


def _to_arrow_table(rows: list, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )
