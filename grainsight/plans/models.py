"""Model fitting and prediction jobs.

The prediction jobs train a model and save it in ``output_dir``. If ``saved_model`` is given,
they load that model and skip training.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from grainsight.analysis.phases import build_crisis_series
from grainsight.datasets import commodities, indicators, outlook
from grainsight.models import nowcast, worsening
from grainsight.models import price_forecast as autoregression
from grainsight.models.linear import LinearModel
from grainsight.models.panel_effects import fit_panel
from grainsight.models.peer_groups import assign_clusters
from grainsight.models.robust_line import fit_huber_line
from grainsight.operators.filters import drop_missing, filter_positive, filter_values
from grainsight.runtime import folder_or_new, materialize
from grainsight.sources.tables import read_table

# Maps each clustering feature to its indicator series code.
PROFILE_SERIES = {
    "stunting": indicators.STUNTING,
    "wasting": "NU.THIN.PC",
    "water": "WS.PIPED.PC",
    "poverty": "PV.POOR.PC",
}


def stunting_panel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stunting for every area and year, including missing ones, from area and year effects."""
    return fit_panel(
        indicators.filter_series(read_table(spark, data_dir, "indicator_wide"))
    )


def stunting_gdp_robust_fit(
    spark: SparkSession, data_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Fit a Huber regression of stunting on log GDP per capita. Loss is linear for residuals beyond ``threshold``."""
    stunting_wide = indicators.filter_series(
        read_table(spark, data_dir, "indicator_wide")
    )
    latest_stunting = indicators.compute_latest_means(stunting_wide, ["iso_code"])
    gdp = outlook.get_latest_gdp_by_area(
        read_table(spark, data_dir, "outlook_wide"), ["gdp_per_capita"]
    )
    points = latest_stunting.join(filter_positive(gdp, "gdp_per_capita"), "iso_code")
    fit = fit_huber_line(
        points.selectExpr("ln(gdp_per_capita) AS x", "value AS y"), threshold
    )
    return fit.withColumnRenamed("points", "areas")


def area_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster countries and districts by stunting, wasting, water and poverty."""
    wide = read_table(spark, data_dir, "indicator_wide").filter(
        f"db = {indicators.MAIN_DATABASE}"
    )
    latest = indicators.compute_latest_means(
        filter_values(wide, "series", PROFILE_SERIES.values())
    )
    agg_exprs = (
        expr(f"max(if(series = '{code}', value, NULL)) AS {name}")
        for name, code in PROFILE_SERIES.items()
    )
    features = drop_missing(latest.groupBy("iso_code").agg(*agg_exprs), *PROFILE_SERIES)
    return assign_clusters(features, "iso_code", list(PROFILE_SERIES), clusters)


def stunting_nowcast(
    spark: SparkSession,
    data_dir: str,
    *,
    known_until: int = 2019,
    target_year: int = 2022,
    saved_model: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stunting predicted from old measurements, beside the last of them. Saves ``stunting_nowcast_model``."""
    stunting_wide = indicators.filter_series(
        read_table(spark, data_dir, "indicator_wide")
    )
    features = materialize(
        nowcast.build_features(stunting_wide, known_until, target_year)
    )
    model = _load_or_train(
        spark,
        saved_model,
        lambda: nowcast.train(features),
        output_dir,
        "stunting_nowcast_model",
    )
    return nowcast.predict(features, model)


def price_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    test_year: int = 2022,
    max_move: float = autoregression.MAX_LOG_RETURN,
    saved_model: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Each price of ``test_year`` forecast a month ahead, from earlier years. Saves ``price_forecast_model``.

    Monthly log returns, observed or forecast, count up to ``max_move`` either way. Infinity lifts that limit.
    """
    prices = commodities.extract_monthly_prices(
        read_table(spark, data_dir, "sheet_rows")
    )
    features = materialize(autoregression.cases(prices, max_move))
    train_df = features.filter(year("period") < test_year)
    model = _load_or_train(
        spark,
        saved_model,
        lambda: autoregression.train(train_df),
        output_dir,
        "price_forecast_model",
    )
    return autoregression.predict(
        features.filter(year("period") == test_year), model, max_move
    )


def phase_worsening_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_test_year: int = 2022,
    saved_model: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """The chance that each recent analysis showed more crisis than the last. Saves ``phase_worsening_model``."""
    features = materialize(
        worsening.cases(
            build_crisis_series(read_table(spark, data_dir, "phase_records"))
        )
    )
    is_train = year("to_date") < first_test_year
    train_df = features.filter(is_train)
    model = _load_or_train(
        spark,
        saved_model,
        lambda: worsening.train(train_df),
        output_dir,
        "phase_worsening_model",
    )
    return worsening.predict(features.filter(~is_train), model)


def _load_or_train(
    spark: SparkSession,
    saved_model: str | None,
    train: Callable[[], LinearModel],
    output_dir: str | None,
    name: str,
) -> LinearModel:
    if saved_model:
        return LinearModel.load(spark, saved_model)
    model = train()
    model.save(spark, f"{folder_or_new(spark, output_dir)}/{name}")
    return model
