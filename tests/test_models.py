"""Check regression and clustering results against reference solutions and optimality conditions."""

import numpy as np
import pytest

from grainsight.models import peer_groups
from grainsight.plans import models, models_sql, nutrition, spending
from grainsight.plans.models import PROFILE_SERIES
from tests.builders import indicator, sheet
from tests.support import (
    assert_rows_equal,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    read_parquet_rows,
)


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_data_dir("sf0.01")


def make_gdp_rows(gdp_by_code: dict[str, float]) -> list[dict]:
    fields = {"release_code": "2022_1", "subject_code": "NGDPDPC"}
    return [
        {"row_id": i, "iso": code, "y2020": f"{gdp:f}", **fields}
        for i, (code, gdp) in enumerate(gdp_by_code.items())
    ]


def make_profile_rows(profiles: list[tuple]) -> list[dict]:
    return [
        indicator(f"A{i:03d}", {2020: value}, series)
        for i, profile in enumerate(profiles)
        for series, value in zip(PROFILE_SERIES.values(), profile)
    ]


def test_panel_effects_match_dummy_variable_regression(spark, data_dir):
    cells = run_sql(models_sql.STUNTING_CELLS, data_dir)
    term_index = {
        term: i
        for i, term in enumerate(
            {term for code, year, _ in cells for term in (code, year)}
        )
    }
    design_matrix = np.zeros((len(cells), len(term_index)))
    for row, (code, year, _) in zip(design_matrix, cells):
        row[[term_index[code], term_index[year]]] = 1
    effects = np.linalg.lstsq(design_matrix, [value for *_, value in cells])[0]

    observed = {(code, year): value for code, year, value in cells}
    codes, years = map(set, zip(*observed))
    expected = [
        (
            c,
            y,
            observed.get((c, y)),
            float(effects[term_index[c]] + effects[term_index[y]]),
        )
        for c in codes
        for y in years
    ]
    assert_rows_equal(models.stunting_panel_effects(spark, data_dir), expected)


def test_panel_effects_are_fitted_within_connected_components(spark, tables):
    rows = [
        indicator("A", {2000: 10.0, 2001: 12.0}),
        indicator("B", {2001: 1.0, 2005: 0.0}),
        indicator("C", {2010: 7.0}),
        indicator("D", {}),
    ]
    fitted_df = models.stunting_panel_effects(
        spark, tables(indicator_wide=rows)
    ).select("iso_code", "year", "fitted")
    connected_rows = [
        ("A", 2000, 10.0),
        ("A", 2001, 12.0),
        ("A", 2005, 11.0),
        ("B", 2000, -1.0),
        ("B", 2001, 1.0),
        ("B", 2005, 0.0),
    ]
    assert_rows_equal(fitted_df, [*connected_rows, ("C", 2010, 7.0)])


def assert_minimizes_huber_loss(spark, data_dir: str) -> tuple:
    x, y = np.array(run_sql(models_sql.INCOME_AND_STUNTING_POINTS, data_dir)).T
    area_count, intercept, slope, loss = models.stunting_gdp_robust_fit(
        spark, data_dir
    ).first()
    residuals = y - intercept - slope * x
    assert area_count == len(x)
    assert loss == pytest.approx(
        np.where(abs(residuals) <= 5, residuals**2 / 2, 5 * abs(residuals) - 12.5).sum()
    )
    # Huber loss is convex, so a zero gradient implies a global minimum.
    clipped_residuals = np.clip(residuals, -5, 5)
    assert (clipped_residuals.mean(), (clipped_residuals * x).mean()) == pytest.approx(
        (0, 0), abs=1e-7
    )
    return intercept, slope


def test_robust_fit_minimizes_huber_loss(spark, data_dir):
    assert_minimizes_huber_loss(spark, data_dir)


@pytest.mark.parametrize("noise", [1, 3000])
def test_robust_fit_handles_low_and_high_outlier_rates(spark, tables, noise):
    rng = np.random.default_rng(8)
    gdp = {f"A{i}": float(np.exp(rng.uniform(6, 11))) for i in range(200)}
    rates = {
        code: 80 - 6 * np.log(value) + rng.normal(0, noise)
        for code, value in gdp.items()
    } | {"A0": 1e6}
    rows = [indicator(code, {2020: rate}) for code, rate in rates.items()]
    _, slope = assert_minimizes_huber_loss(
        spark, tables(indicator_wide=rows, outlook_wide=make_gdp_rows(gdp))
    )
    assert slope == pytest.approx(-6, abs=0.3 * noise)


def test_robust_fit_is_null_for_constant_gdp(spark, tables):
    rows = [indicator(code, {2020: 1.0}) for code in "ABC"]
    data_dir = tables(
        indicator_wide=rows, outlook_wide=make_gdp_rows({"A": 900, "B": 900, "C": -5})
    )
    assert collect_rows(models.stunting_gdp_robust_fit(spark, data_dir)) == [
        (2, None, None, None)
    ]


def test_correlation_is_null_for_constant_series(spark, tables):
    stunting_rows = [
        indicator(code, {2020: rate})
        for code, rate in {"A": 1.0, "B": 2.0, "C": 4.0}.items()
    ]
    constant_rows = [indicator(code, {2020: 0.1}, "AVERAGED") for code in "AAABC"] + [
        indicator(code, {2020: 7.0}, "FLAT") for code in "AB"
    ]
    result = nutrition.stunting_correlates(
        spark, tables(indicator_wide=stunting_rows + constant_rows)
    )
    assert_rows_equal(result, [(2, "AVERAGED", 3, 3, None), (2, "FLAT", 2, 2, None)])


def test_spending_curves_are_null_where_undefined(spark, tables):
    def make_year_sheet(year: str, *amounts: tuple[str, str]) -> list[tuple]:
        header = [None, "Expenditure on food2", "Consumer expenditures3"]
        return sheet(
            "budgets", year, [[], [], header, *(["place", *pair] for pair in amounts)]
        )

    rows = (
        make_year_sheet("2001", ("1", "4"), ("2", "4"))
        + make_year_sheet("2002", ("0.07", "0.7"), ("1", "10"))
        + make_year_sheet("2003", ("1", "2"), ("2", "4"))
    )
    curves_df = spending.food_share_curve(spark, tables(sheet_rows=rows))
    assert_rows_equal(
        curves_df,
        [
            (2001, 2, None, None, None),
            (2002, 2, 10.0, 0.0, None),
            (2003, 2, 50.0, 0.0, None),
        ],
    )


def test_clusters_are_converged_ordered_and_tighter_than_quartiles(
    spark, tables, data_dir
):
    result = sorted(
        collect_rows(models.area_clusters(spark, data_dir)),
        key=lambda row: (row[1], row[0]),
    )
    assert_rows_equal(
        [row[:5] for row in result], run_sql(models_sql.AREA_PROFILES, data_dir)
    )

    points, labels = np.array([row[1:5] for row in result]), np.array(
        [row[5] - 1 for row in result]
    )
    points /= points.std(axis=0)

    def get_centroids(assignments: np.ndarray) -> np.ndarray:
        return np.array(
            [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
        )

    quartiles = np.arange(len(points)) * 4 // len(points)
    assert (np.diff(get_centroids(labels)[:, 0]) > 0).all()
    assert (
        ((points[:, None] - get_centroids(labels)) ** 2).sum(axis=2).argmin(axis=1)
        == labels
    ).mean() >= 0.98
    assert ((points - get_centroids(labels)[labels]) ** 2).sum() <= (
        (points - get_centroids(quartiles)[quartiles]) ** 2
    ).sum()

    reordered_dir = tables(
        indicator_wide=read_parquet_rows(f"{data_dir}/indicator_wide.parquet")[::-1]
    )
    assert_rows_equal(models.area_clusters(spark, reordered_dir), result)


@pytest.mark.parametrize(
    ("stunting", "clusters"),
    [
        ([1] * 30 + [2, 3, 40], [1] * 30 + [2, 3, 4]),
        ([0.1] * 7 + [9], [1] * 7 + [2]),
        ([5], [1]),
    ],
    ids=["one common profile", "two profiles", "one area"],
)
def test_few_distinct_profiles_get_separate_clusters(spark, tables, stunting, clusters):
    data_dir = tables(
        indicator_wide=make_profile_rows([(value, 1.0, 1.0, 1.0) for value in stunting])
    )
    assert [
        row[-1] for row in sorted(collect_rows(models.area_clusters(spark, data_dir)))
    ] == clusters


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(peer_groups, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        models.area_clusters(spark, get_sample_data_dir("sf0.01"))
