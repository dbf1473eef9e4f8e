"""Evaluate the predictive models on held-out data and check for leakage by perturbing future values."""

import numpy as np
import pytest

from grainsight.plans import models, models_sql, phases_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    COUNTRIES,
    INDICATOR_YEARS,
    STUNTING,
    make_feed_record,
    indicator,
    make_price_sheet_cells,
    sheet,
    write_tables,
)
from tests.support import (
    assert_rows_equal,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    read_parquet_rows,
)


def make_trending_areas(rng: np.random.Generator) -> list[dict]:
    def make_area_row(code: str) -> dict:
        level = rng.uniform(30, 60)
        trend = rng.normal(-0.6, 0.5)
        observed_years = (year for year in INDICATOR_YEARS if rng.random() < 0.5)
        return indicator(
            code,
            {
                year: level + trend * (year - 2000) + rng.normal(0, 0.5)
                for year in observed_years
            },
        )

    return [make_area_row(f"AREA.{i}") for i in range(1500)]


def make_autocorrelated_prices(rng: np.random.Generator) -> list[tuple]:
    returns = rng.normal(0, 0.04, (200, 96))
    for month in range(1, 96):
        returns[:, month] += 0.5 * returns[:, month - 1]
    prices = {
        f"Crop {i}": list(500 * np.exp(series.cumsum()))
        for i, series in enumerate(returns)
    }
    return sheet("large market", "Monthly Prices", make_price_sheet_cells(prices))


def make_seasonal_analyses(rng: np.random.Generator) -> list[dict]:
    records = []
    for zone in range(150):
        level = rng.integers(100, 400)
        for year in range(2018, 2024):
            for month, seasonal_effect in (("Feb", 0), ("Aug", 25)):
                crisis_population = int(level + seasonal_effect + rng.normal(0, 20))
                counts = (1000 - crisis_population, 0, crisis_population, 0, 0)
                records.append(
                    make_feed_record(
                        10**7 + len(records),
                        f"Y{zone}",
                        year,
                        f"{month} {year}",
                        counts=counts,
                    )
                )
    return records


@pytest.fixture(scope="module", params=["built", "sample"])
def data_dir(request, tmp_path_factory):
    """Return a directory of sample tables, or of synthetic series with a known signal plus edge-case rows."""
    if request.param == "sample":
        return get_sample_data_dir("sf0.01")
    rng = np.random.default_rng(4)
    edge_cases = generate_edge_case_tables(seed=1)
    return write_tables(
        tmp_path_factory.mktemp("signals"),
        countries=COUNTRIES,
        indicator_wide=make_trending_areas(rng) + edge_cases["indicator_wide"],
        sheet_rows=make_autocorrelated_prices(rng) + edge_cases["sheet_rows"],
        phase_records=make_seasonal_analyses(rng) + edge_cases["phase_records"],
    )


def test_nowcast_beats_last_value_baseline_without_leakage(
    spark, tables, data_dir, out
):
    result = sorted(
        collect_rows(models.stunting_nowcast(spark, data_dir, output_dir=out))
    )
    assert_rows_equal(
        [row[:3] for row in result], run_sql(models_sql.NOWCAST_CASES, data_dir)
    )
    assert all(0 <= row[3] <= 100 for row in result)
    baseline, actual, predicted = np.array(
        [row[1:] for row in result if row[2] is not None]
    ).T
    assert abs(predicted - actual).mean() <= 0.9 * abs(baseline - actual).mean()

    saved_model_df = models.stunting_nowcast(
        spark, data_dir, saved_model=f"{out}/stunting_nowcast_model"
    )
    assert sorted(collect_rows(saved_model_df)) == result

    future_values = {"y2020": 99.0, "y2021": None, "y2022": 1.0}
    rows = read_parquet_rows(f"{data_dir}/indicator_wide.parquet")
    perturbed_dir = tables(
        indicator_wide=[
            row | future_values if row["series"] == STUNTING else row for row in rows
        ]
    )
    retrained_df = models.stunting_nowcast(spark, perturbed_dir).select(
        "iso_code", "predicted"
    )
    assert sorted(collect_rows(retrained_df)) == [(row[0], row[3]) for row in result]


def test_price_forecast_beats_naive_baseline_without_leakage(
    spark, tables, data_dir, out
):
    result = sorted(
        collect_rows(models.price_forecast(spark, data_dir, output_dir=out))
    )
    assert_rows_equal(
        [row[:5] for row in result], run_sql(models_sql.FORECAST_CASES, data_dir)
    )
    actual, baseline, forecast = np.log([row[3:] for row in result]).T
    assert abs(forecast - actual).mean() <= 0.98 * abs(baseline - actual).mean()

    saved_model_df = models.price_forecast(
        spark, data_dir, saved_model=f"{out}/price_forecast_model"
    )
    assert sorted(collect_rows(saved_model_df)) == result

    perturbed_rows = read_parquet_rows(f"{data_dir}/sheet_rows.parquet")
    for cells in (row["cells"] for row in perturbed_rows):
        if cells and "2022M06" <= (cells[0] or "") <= "2022M12":
            cells[1:] = [cell and cell.replace("1", "7") for cell in cells[1:]]
    retrained_df = models.price_forecast(
        spark, tables(sheet_rows=perturbed_rows)
    ).filter("month(period) <= 6")
    assert [row[5] for row in sorted(collect_rows(retrained_df))] == [
        row[5] for row in result if row[2].month <= 6
    ]


def test_worsening_model_beats_base_rate_without_leakage(spark, tables, data_dir, out):
    result = sorted(
        collect_rows(models.phase_worsening_model(spark, data_dir, output_dir=out))
    )
    cases = run_sql(models_sql.WORSENING_CASES, data_dir)
    assert_rows_equal(
        [row[:3] for row in result], [case for case in cases if case[1].year >= 2022]
    )
    base_rate = np.mean(
        [worsened for _, end_date, worsened in cases if end_date.year < 2022]
    )
    outcome, probability = np.array([row[2:] for row in result]).T
    assert ((probability >= 0) & (probability <= 1)).all()
    assert ((probability - outcome) ** 2).mean() <= 0.95 * (
        (base_rate - outcome) ** 2
    ).mean()

    saved_model_df = models.phase_worsening_model(
        spark, data_dir, saved_model=f"{out}/phase_worsening_model"
    )
    assert sorted(collect_rows(saved_model_df)) == result

    # If all of a case's prior analyses end before 2022, its prediction must not depend on counts from 2022 onward.
    perturbed_rows = read_parquet_rows(f"{data_dir}/phase_records.parquet")
    for record in perturbed_rows:
        if (
            (record["period_to"] or "")[-4:] >= "2022"
            and record["phases"]
            and record["phases"][0]
        ):
            first_phase = record["phases"][0]
            first_phase["population"] = first_phase["population"] and max(
                first_phase["population"], 9 * first_phase["population"]
            )
    retrained_rows = sorted(
        collect_rows(
            models.phase_worsening_model(spark, tables(phase_records=perturbed_rows))
        )
    )
    pre_2022_history_sql = f"SELECT country, to_date FROM ({phases_sql.PHASE_CHANGES}) WHERE year(previous_to_date) < 2022"
    unaffected_keys = set(run_sql(pre_2022_history_sql, data_dir))
    before, after = (
        [row[3] for row in rows if row[:2] in unaffected_keys]
        for rows in (result, retrained_rows)
    )
    assert before and before == after


def test_models_fall_back_to_baselines_without_training_data(
    spark, tables, out, caplog
):
    data_dir = tables(
        indicator_wide=[
            indicator("A", {2019: 30.0}),
            indicator("B", {2003: 140.0}),
            indicator("C", {2021: 5.0}),
        ],
        sheet_rows=sheet(
            "m",
            "Monthly Prices",
            make_price_sheet_cells({"Maize": [2, 4, None, 8]}, first_year=2022),
        ),
        phase_records=[
            make_feed_record(1, "AL", 2022, "Jan 2022"),
            make_feed_record(2, "AL", 2022, "Jun 2022"),
        ],
    )
    expected = [("A", 30.0, None, 30.0), ("B", 140.0, None, 100.0)]
    assert_rows_equal(
        models.stunting_nowcast(spark, data_dir, output_dir=out), expected
    )
    assert_rows_equal(
        models.stunting_nowcast(
            spark, data_dir, saved_model=f"{out}/stunting_nowcast_model"
        ),
        expected,
    )
    assert_rows_equal(
        models.price_forecast(spark, data_dir).select("actual", "forecast"),
        [(4.0, 2.0)],
    )
    assert_rows_equal(
        models.phase_worsening_model(spark, data_dir).select("worsened", "probability"),
        [(False, 0.5)],
    )
    assert caplog.text.count("the model gives") == 3


def test_nowcast_fits_small_training_set(spark, tables):
    declining_rows = [
        indicator(f"A{i}", {year: 60.0 + i - (year - 2000) for year in INDICATOR_YEARS})
        for i in range(3)
    ]
    result = models.stunting_nowcast(
        spark, tables(indicator_wide=declining_rows)
    ).collect()
    assert len(result) == 3 and all(
        abs(row.predicted - row.actual) < 0.1 < row.baseline - row.actual
        for row in result
    )


def test_price_forecast_max_move_is_configurable(spark, tables):
    doubling_price_cells = make_price_sheet_cells(
        {"Maize": [2.0**month for month in range(13)]}, first_year=2021
    )
    data_dir = tables(sheet_rows=sheet("m", "Monthly Prices", doubling_price_cells))
    assert models.price_forecast(spark, data_dir).first().forecast == pytest.approx(
        2048 * np.exp(0.5)
    )
    assert models.price_forecast(
        spark, data_dir, max_move=np.inf
    ).first().forecast == pytest.approx(4096, rel=1e-3)
