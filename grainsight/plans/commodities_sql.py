"""DuckDB SQL reference queries for the commodity jobs."""

from grainsight.plans.shared_sql import (
    parse_decimal_sql,
    parse_month_code_sql,
    snap_to_zero_sql,
)

PRICE_ROWS = f"""(
    SELECT r.path, r.row_idx, r.cells, header.cells AS names, {parse_month_code_sql("r.cells[1]")} AS period
    FROM sheet_rows r
    LEFT JOIN sheet_rows header ON header.path = r.path AND header.sheet = r.sheet AND header.row_idx = 4
    WHERE r.sheet = 'Monthly Prices' AND r.row_idx >= 7)"""


def _price_cells_sql(commodity_expr: str) -> str:
    return f"""(
    SELECT path, row_idx, {commodity_expr} AS commodity, period, {parse_decimal_sql("cells[place]")} AS price
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM {PRICE_ROWS})
    WHERE period IS NOT NULL AND place > 1 AND name != ''
    QUALIFY place = min(place) OVER (PARTITION BY path, commodity))"""


def _commodity_price_sql(name: str) -> str:
    return parse_decimal_sql(f"cells[list_position(names, '{name}')]")


MONTHLY_PRICES = f"""(
    SELECT path, commodity, period, arg_max(c.price, row_idx) AS price, 12 * year(period) + month(period) AS month_no
    FROM {_price_cells_sql("name")} c WHERE c.price > 0 GROUP BY ALL)"""

# Index sheet columns that follow the month code, in sheet order.
INDEX_NAMES = (
    "energy",
    "non_energy",
    "agriculture",
    "beverages",
    "food",
    "oils_meals",
    "grains",
    "other_food",
    "raw_materials",
    "timber",
    "other_raw_mat",
    "fertilizers",
    "metals_minerals",
    "base_metals",
    "precious_metals",
)

COMMODITY_PRICES = "SELECT * FROM " + _price_cells_sql(
    "CASE name WHEN 'Wheat, US HRW' THEN 'Wheat' WHEN 'Rice, Thai 5%' THEN 'Rice' ELSE name END"
)

COMMODITY_INDICES = f"""
SELECT path, row_idx, {parse_month_code_sql("cells[1]")} AS period,
       {", ".join(f"{parse_decimal_sql(f'cells[{position}]')} AS {name}" for position, name in enumerate(INDEX_NAMES, 2))}
FROM sheet_rows WHERE sheet = 'Monthly Indices' AND row_idx >= 10 AND period IS NOT NULL"""

COMMODITY_PRICE_HISTORY = f"""
SELECT path, period, {_commodity_price_sql("Palm oil")} AS palm_oil, {_commodity_price_sql("Sunflower oil")} AS sunflower_oil,
       {_commodity_price_sql("Maize")} AS maize, {_commodity_price_sql("Wheat, US HRW")} AS wheat, period AS date_popup
FROM {PRICE_ROWS} WHERE period >= DATE '2010-01-01'"""

COMMODITY_INDEX_HISTORY = f"""
SELECT path, period, agriculture, food, oils_meals, grains, other_food, fertilizers
FROM ({COMMODITY_INDICES}) WHERE period >= DATE '2010-01-01'"""

PRICE_CHANGE_SINCE_BASELINE = f"""
SELECT path, commodity, arg_min(price, period) AS base_price, max(period) AS latest_period,
       arg_max(price, period) AS latest_price, first(period ORDER BY price DESC, period) AS peak_period,
       max(price) AS peak_price, 100 * (latest_price - base_price) / base_price AS change_percent,
       peak_price >= 2 * base_price AS doubled
FROM {MONTHLY_PRICES} WHERE period >= DATE '2020-03-01'
GROUP BY path, commodity HAVING min(period) = DATE '2020-03-01'"""

PRICE_MOMENTUM = f"""
WITH prices AS {MONTHLY_PRICES},
changes AS (
    SELECT p.*, 100 * (p.price - m.price) / m.price AS monthly, 100 * (p.price - y.price) / y.price AS yearly
    FROM prices p
    LEFT JOIN prices m ON m.path = p.path AND m.commodity = p.commodity AND m.month_no = p.month_no - 1
    LEFT JOIN prices y ON y.path = p.path AND y.commodity = p.commodity AND y.month_no = p.month_no - 12)
SELECT path, commodity, period, price, {snap_to_zero_sql("monthly")} AS monthly_change, {snap_to_zero_sql("yearly")} AS yearly_change,
       avg(price) OVER recent AS mean_12m, {snap_to_zero_sql("stddev_samp(monthly) OVER recent")} AS volatility_12m
FROM changes WINDOW recent AS (PARTITION BY path, commodity ORDER BY month_no RANGE 11 PRECEDING)"""

PRICE_SPIKE_EPISODES = f"""
WITH high AS (
    FROM {MONTHLY_PRICES} QUALIFY price >= 2 * min(price) OVER (
        PARTITION BY path, commodity ORDER BY month_no RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)),
runs AS (SELECT *, month_no - row_number() OVER (PARTITION BY path, commodity ORDER BY month_no) AS run FROM high)
SELECT path, commodity, min(period) AS start_period, max(period) AS end_period, count(*)::int AS months,
       max(price) AS peak_price
FROM runs GROUP BY path, commodity, run"""

COMMODITY_COMOVEMENT_GROUPS = f"""
WITH RECURSIVE prices AS {MONTHLY_PRICES},
moves AS (
    SELECT path, commodity, now.month_no, ln(now.price / before.price) AS move
    FROM prices now JOIN prices before USING (path, commodity) WHERE before.month_no = now.month_no - 1),
links AS (
    SELECT path, a.commodity AS member, b.commodity AS other FROM moves a JOIN moves b USING (path, month_no)
    GROUP BY ALL HAVING count(*) >= 24 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
                        AND corr(a.move, b.move) >= 0.7),
reach AS (
    SELECT DISTINCT path, commodity, commodity AS member FROM prices
    UNION
    SELECT path, commodity, other FROM reach JOIN links USING (path, member))
SELECT path, commodity, min(member) AS group_name, count(*)::int AS group_size FROM reach GROUP BY ALL"""
