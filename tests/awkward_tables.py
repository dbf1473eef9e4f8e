"""Input tables sampled from small sets of edge-case values, so ties, duplicates and invalid data are common.

All figures, including the deliberately malformed text and files, are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    COUNTRIES,
    INDICATOR_YEARS,
    OUTLOOK_YEARS,
    POTASH,
    STUNTING,
    sheet,
    make_workbook,
)

_AREAS = [
    "Aldora",
    "ALDORA ",
    "BÉVANIA",
    "Aldora and Bevania",
    "Port, Dunholm Isl.",
    "New Ostrel",
    "China",
    "China, mainland",
    "China, Taiwan Province of",
    "World",
    "",
    None,
]
_CODES = [
    "ALD",
    "BEV",
    "CHN",
    "DUN",
    "SSF",
    "ALD.1",
    "ALD.2.b",
    "BEV.1",
    "XXX.1",
    "ald",
    "AL",
    "",
    None,
]
_NUMERIC_EDGE_CASES = [
    "..",
    "NA",
    "NaN",
    "inf",
    "1d",
    "1e3",
    "--",
    ".5",
    "5.",
    "+5",
    "٣",
    "",
    None,
]
_MONTHS = [
    "Dec 2021",
    "Jan 2022",
    "FEB 2022",
    "mar 2022",
    "Mar 2022",
    "Nov 2023",
    "June 2022",
    "Mar 2022 ",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = Random(seed)
    sheets = _random_sheets(rng)
    income_groups = [
        "Low income",
        "Lower middle income",
        "Upper middle income",
        "High income",
        "Unclassified",
        None,
    ]
    geometries = ['{"type":"Polygon","coordinates":[[0,1],[2,3]]}', "line", None]
    return {
        "countries": COUNTRIES,
        "income_groups": [
            (pos, rng.choice(_CODES), rng.choice(income_groups))
            for pos in rng.sample(range(99), 20)
        ],
        "map_shapes": [
            (pos, rng.choice(geometries), rng.choice(_CODES))
            for pos in rng.sample(range(-9, 99), 20)
        ],
        "fertilizer_facts": _with_duplicates(
            rng, [_random_fertilizer_fact(rng) for _ in range(700)]
        ),
        "undernourishment_facts": _with_duplicates(
            rng, [_random_hunger_fact(rng) for _ in range(300)]
        ),
        "indicator_wide": _with_duplicates(
            rng, [_random_indicator_row(rng) for _ in range(400)]
        ),
        "outlook_wide": [
            _random_outlook_row(rng, row_id) for row_id in rng.sample(range(10**6), 250)
        ],
        "phase_records": [
            _random_feed_record(rng, record_id)
            for record_id in rng.sample(range(-99, 10**6), 400)
        ],
        "population_responses": [
            (i, rng.choice([2021, 2022, 2022]), _random_response_body(rng))
            for i in range(60)
        ],
        "downloads": [
            _random_download(rng, download_id)
            for download_id in rng.sample(range(999), 120)
        ],
        "sheet_rows": [
            row
            for (path, name), rows in sheets.items()
            for row in sheet(path, name, rows)
            if rng.random() > 0.03
        ],
        "workbooks": [
            *(
                (f"{name} {path}", make_workbook({name: rows}))
                for (path, name), rows in sheets.items()
            ),
            ("absent", None),
            ("cut off", make_workbook({"Notes": [["text"]]})[:200]),
        ],
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2022, 3, 27, 1) + timedelta(
        days=rng.choice([-400, -70, 0, 0, 0, 1]), seconds=_random_delay_seconds(rng)
    )


def _random_delay_seconds(rng: Random) -> float:
    return rng.choice([0, 0.5, 1800, 3600, 3600.5, 7200, 82799.999999])


def _cell(rng: Random, *extra_values: str) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(_NUMERIC_EDGE_CASES)
    return rng.choice(["0", "-3.25", "13", "13.0", " 26 ", "7.5", "120", *extra_values])


def _random_fertilizer_fact(rng: Random) -> tuple:
    elements = ["Agricultural Use", "Import Quantity", "Export Quantity"] * 3 + [
        "Production",
        "Stock Change",
        None,
    ]
    return (
        rng.choice(_AREAS),
        rng.choice(elements),
        rng.choice([POTASH, POTASH, "Urea", "urea", None]),
        rng.choice([2013, 2016, 2017, 2018, 2019, 2020, None]),
        rng.choice([0.0, 0.0, -80.0, 10.0, 80.0, 500.0, None]),
        rng.choice(["official", "imputed", "Émis", "", None]),
        _random_timestamp(rng),
    )


def _random_hunger_fact(rng: Random) -> tuple:
    items = [
        "Prevalence of undernourishment (percent) (annual value)",
        "Number of people undernourished (million) (annual value)",
    ]
    notes = [
        'said "no", twice',
        "two\nlines",
        "dos\r\nline",
        "lone\rreturn",
        " padded ",
        "back\\slash\\",
        '"',
        "NA",
        "",
    ]
    return (
        rng.choice([*_AREAS, "World", "#1"]),
        rng.choice([*items * 4, "a/b=c", "A/B=C", "long " * 80, "", None]),
        rng.choice(["2000", "2004-2006", None]),
        _cell(rng, "<2.5", "1,020.5", "<", "7\n"),
        rng.choice(["%", " ", None]),
        rng.choice([*notes, None]),
    )


def _random_indicator_row(rng: Random) -> tuple:
    rare_code = f"RARE.{rng.randrange(30)}"
    series_codes = [STUNTING] * 3 + [
        "DM.PPL.ALL",
        "NU.THIN.PC",
        "WS.PIPED.PC",
        "PV.POOR.PC",
        "FLAT",
        rare_code,
    ]
    code = rng.choice(series_codes)
    density = rng.choice([0, 0.05, 0.2, 0.9])
    values = [4.0] if code == "FLAT" else [0.0, -2.5, 10.0, 10.0, 37.25, 64.0]
    cells = (
        rng.choice(values) if rng.random() < density else None for _ in INDICATOR_YEARS
    )
    return (
        rng.choice([2, 2, 2, 11]),
        code,
        rng.choice(_CODES),
        rng.choice(["Zed", "Éa", "abe", None]),
        *cells,
    )


def _random_outlook_row(rng: Random, row_id: int) -> dict:
    last_year = rng.choice([2016, 2019, 2022, 2027])
    return {
        "row_id": row_id,
        "release_code": rng.choice(["2021_2", "2022_1", "2022_1", "2022_2"]),
        "iso": rng.choice(_CODES),
        "subject_code": rng.choice(["NGDPD", "NGDPDPC", "NGDPDPC", "DEBT", None]),
        "units": rng.choice(["Dollars", None]),
        **{
            f"y{year}": _cell(rng, "1,200", "1200.0")
            for year in OUTLOOK_YEARS
            if year <= last_year
        },
    }


def _random_feed_record(rng: Random, record_id: int) -> tuple:
    counts = [0, 0, 0, 10, 10, 40, 40, 40, 300, 3 * 10**9] * 3 + [-5, None]
    entries = [{"population": count} for count in counts] + [None]
    phases = [rng.choice(entries) for _ in range(rng.choice([0, 4, 5, 5, 5, 5, 5, 6]))]
    return (
        record_id,
        _random_timestamp(rng),
        rng.choice(
            [
                "AL",
                "AL",
                "ALD",
                "NA",
                "CN",
                "CF",
                "LAC",
                "",
                None,
                *[f"Z{rng.randrange(40)}"] * 6,
            ]
        ),
        rng.choice(_MONTHS),
        rng.choice(_MONTHS[:6] * 3 + _MONTHS),
        rng.choice([2021, 2022, 2023] * 9 + [None]),
        rng.choice(["Acute needs", "acute needs", "", None]),
        rng.choice(["A", None]),
        phases if rng.random() > 0.05 else None,
    )


def _random_response_body(rng: Random) -> str | None:
    fields = {
        "country": rng.choice(["NA", "AL", None]),
        "projected_period_dates": rng.choice(['Jan "22" – Mar', "", None]),
        "population": rng.choice([0, 12345678901]),
        "Population": 5,
        "phase3_population_projected": 7,
        "areas": [{"country": "XX", "population": 1}],
    }
    records = [
        dict(rng.sample(list(fields.items()), rng.randrange(7)))
        for _ in range(rng.randrange(4))
    ]
    body = json.dumps(records, indent=rng.choice([None, 1]))
    malformed_bodies = [
        body[:-1],
        body + " busy",
        body + "]",
        json.dumps(fields),
        '[{"population": 1}, 5]',
        "[null]",
        "<p>",
        "",
        None,
    ]
    return rng.choice(malformed_bodies) if rng.random() < 0.4 else f" {body}\n"


def _random_download(rng: Random, download_id: int) -> tuple:
    dataset = rng.choice(list(_BODY_GENERATORS))
    newline = rng.choice(["\n", "\r\n"])
    body = (
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + newline.join(_BODY_GENERATORS[dataset](rng))
        + rng.choice(["", newline])
    )
    url = "https://stats.example/" + rng.choice(
        ["a.csv", "a.csv", "b.csv?x=1&y=2", "unlinked.csv"]
    )
    return (
        download_id,
        dataset,
        url,
        _random_timestamp(rng),
        rng.choice([body] * 12 + ["", None]),
    )


def _random_price_page(rng: Random) -> list[str]:
    anchors = [
        '<a href="a.csv">CSV</a>',
        "<A data-href='old.csv'\n HREF = 'b.csv?x=1&amp;y=2'>CSV</A >",
        '<a href="never.csv">CSV</a>',
        '<a name="top">CSV</a>',
        '<a href="x.csv"> CSV</a>',
        '<a href="x.csv">csv</a>',
        '<abbr href="x.csv">CSV</abbr>',
    ]
    return rng.sample(anchors, 3)


def _random_index_file(rng: Random) -> list[str]:
    dates = [
        "1999-12",
        "2000-01",
        "2009-12-31",
        "2010-01",
        "2010-01-01",
        '"2010-02"',
        "2010-13",
        "2010-02-30",
        "2010",
        "",
    ]
    rows = (
        [
            rng.choice(dates),
            *(_cell(rng, '"8"') or "" for _ in range(rng.choice([3, 6, 9]))),
        ]
        for _ in range(9)
    )
    header = "Date,Food Price Index,Meat,Dairy,Cereals,Oils,Sugar,,"
    return [
        "2001-01,1,1",
        rng.choice(['"Base, nominal"', ""]),
        header,
        *map(",".join, rows),
    ]


def _random_export_file(rng: Random) -> list[str]:
    def random_line() -> str:
        counts = (
            rng.choice(
                ["0", "10", "50", "1,200", "3,000,000,000", ""] * 12
                + ["many", "-4", " 7"]
            )
            for _ in range(5)
        )
        country = rng.choice([*_AREAS, "Central African Republic", 'The ""Horn""'])
        fields = [
            country,
            *counts,
            rng.choice(_MONTHS),
            rng.choice(_MONTHS),
            rng.choice(["IPC", "CH", "CH", ""]),
        ]
        return ",".join(f'"{field or ""}"' for field in fields)

    header = '"Country","Phase 2","Phase 3","Phase 4","Phase 5","Phase 3+","Period from","Period to","IPC/CH"'
    return [
        '"Title"',
        header,
        *(random_line() for _ in range(rng.choice([0, 2, 45]))),
        "",
        '"A note, with commas."',
    ]


def _random_restrictions_file(rng: Random) -> list[str]:
    weeks = ["1", "2", "2", "3", "10", "2.5", "Total", ""]
    rows = (
        [
            rng.choice(weeks),
            *(_cell(rng) or "" for _ in range(rng.choice([2, 3, 3, 4]))),
        ]
        for _ in range(10)
    )
    return ["Week,2008,2020,2022", *map(",".join, rows)]


_BODY_GENERATORS = {
    "price_page": _random_price_page,
    "price_index": _random_index_file,
    "phase_export": _random_export_file,
    "restrictions": _random_restrictions_file,
}


def _random_sheets(rng: Random) -> dict[tuple[str, str], list[list]]:
    def random_row(label: str | None, width: int) -> list:
        return [
            label,
            *(_cell(rng) for _ in range(rng.choice([width] * 8 + [1, width + 2]))),
        ]

    def random_monthly_rows(width: int) -> list[list]:
        codes = [
            f"{year}M{month:02d}"
            for year in (2009, 2019, 2020, 2021, 2022)
            for month in range(1, 14)
        ]
        return [
            random_row(code, width)
            for code in codes + rng.choices(codes, k=8) + [" 2020M03", None]
        ] + [[], ["Note"]]

    commodities = [
        "Palm oil",
        "Maize",
        "Maize",
        "Wheat",
        "Wheat, US HRW",
        "Rice, Thai 5%",
        "Öl.",
        "",
        None,
    ]
    budget_columns = ["Expenditure on food2", "Consumer expenditures3"] * 2 + [
        "Households"
    ]
    sheets = {}
    for path in ("north", "south", "west"):
        price_header = [rng.choice([None, "Maize"]), *rng.sample(commodities, 7)]
        sheets[path, "Monthly Prices"] = [
            ["Prices"],
            [],
            [],
            [],
            price_header,
            [],
            random_row("2020M03", 7),
            *random_monthly_rows(7),
        ]
        sheets[path, "Monthly Indices"] = [
            *[["Indices"]] * 9,
            random_row("2020M03", 15),
            *random_monthly_rows(15),
        ]
        for name in ("2017", "2018", "2019", "2020", "20200"):
            budget_header = [None, *rng.sample(budget_columns, 3)]
            sheets[path, name] = [
                ["Budgets"],
                [],
                budget_header,
                *(random_row(rng.choice(_AREAS), 3) for _ in range(15)),
            ]
    return sheets
