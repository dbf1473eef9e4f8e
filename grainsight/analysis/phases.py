"""Hunger phase analyses: time series, regional rollups, source reconciliation and alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, explode, expr, lead, least, lit, sequence

from grainsight.datasets import phase_feed
from grainsight.functions.arithmetic import percent_of, sum_columns
from grainsight.functions.phases import PHASES
from grainsight.operators.aggregates import roll_up
from grainsight.operators.columns import select_strict
from grainsight.operators.countries import NOT_FOUND, convert_code, resolve_name
from grainsight.operators.joins import lookup
from grainsight.operators.latest import first_per_key, latest_per_key, sort_key_sql

ALERT_KEY = ("country", "to_date", "kind")


def build_crisis_series(records: DataFrame) -> DataFrame:
    """Return the latest complete record per ``country`` and ``to_date``, with its ``crisis_share``.

    The result has at most one row per area and month, so windowing by area is safe even for skewed areas.
    """
    complete_records = phase_feed.filter_complete_records(records).selectExpr(
        "country", "to_date", "record_id", "phase_3plus", "analysed"
    )
    analyses = latest_per_key(complete_records, ["country", "to_date"], ["record_id"])
    return analyses.withColumn(
        "crisis_share", percent_of("phase_3plus", "analysed")
    ).drop("analysed")


def compute_crisis_changes(records: DataFrame) -> DataFrame:
    """Return the output of :func:`build_crisis_series` with the change since each area's previous analysis."""
    area_window = "OVER (PARTITION BY country ORDER BY to_date)"
    return build_crisis_series(records).selectExpr(
        "*",
        f"lag(to_date) {area_window} AS previous_to_date",
        f"phase_3plus - lag(phase_3plus) {area_window} AS people_change",
        f"crisis_share - lag(crisis_share) {area_window} AS share_change",
    )


def compute_regional_totals(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up the number of people in crisis to region, continent and world level.

    Uses each area's latest analysis, and excludes the area if that analysis is incomplete.
    """
    flattened = (
        phase_feed.flatten(records)
        .filter("country IS NOT NULL")
        .withColumn("analysed", sum_columns(*PHASES))
    )
    counts = flattened.selectExpr(
        "country", *phase_feed.RECENCY_COLUMNS, "analysed", "phase_3plus"
    )
    latest = phase_feed.keep_latest(counts, "country").filter("analysed IS NOT NULL")
    levels = {"region": "un_region", "continent": "continent"}
    with_regions = convert_code(
        latest,
        countries,
        "country",
        {name: name for name in levels.values()},
        match_on=["iso2"],
    )
    measures = (
        "count(*) AS analyses",
        "sum(analysed) AS analysed",
        "sum(phase_3plus) AS phase_3plus",
    )
    totals = roll_up(with_regions, levels, [expr(measure) for measure in measures])
    return totals.withColumn("crisis_share", percent_of("phase_3plus", "analysed"))


def compute_valid_totals_by_month(records: DataFrame) -> DataFrame:
    """Count the areas and people in crisis in the point-in-time valid snapshot for each month of the feed.

    Validity intervals avoid rescanning the feed for every month: an analysis is valid from the month it
    becomes its area's latest until it expires or is superseded.
    """
    flattened = phase_feed.flatten(records).withColumn(
        "as_of", expr("trunc(date(fetched_at), 'month')")
    )
    first_month, last_month = (
        lit(month).cast("date")
        for month in flattened.selectExpr("min(as_of)", "max(as_of)").first()
    )

    fetched_records = flattened.selectExpr(
        "country", "as_of", *phase_feed.RECENCY_COLUMNS, "source", "phase_3plus"
    )
    running_window = Window.partitionBy("country").orderBy("as_of")
    latest_expr = expr(
        f"max_by(struct(to_date, source, phase_3plus), {sort_key_sql(phase_feed.RECENCY_COLUMNS, nulls_high=True)})"
    )
    validity_intervals = (
        phase_feed.keep_latest(
            fetched_records.filter("country IS NOT NULL"), "country", "as_of"
        )
        .select(
            "as_of",
            lead("as_of").over(running_window).alias("next_fetch"),
            latest_expr.over(running_window).alias("latest"),
        )
        .select("as_of", "next_fetch", "latest.*")
        .withColumn(
            "until",
            least(
                add_months("to_date", phase_feed.grace_months()),
                add_months("next_fetch", -1),
                last_month,
            ),
        )
        .filter("to_date IS NOT NULL AND as_of <= until")
    )

    one_month = expr("INTERVAL 1 MONTH")
    monthly_rows = validity_intervals.select(
        explode(sequence("as_of", "until", one_month)).alias("as_of"),
        "to_date",
        "phase_3plus",
    )
    date_spine = records.sparkSession.range(0, 1, 1, 1).select(
        explode(sequence(first_month, last_month, one_month)).alias("as_of")
    )
    return (
        monthly_rows.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            expr("count(to_date) AS areas"),
            expr("coalesce(sum(phase_3plus), 0) AS phase_3plus"),
        )
    )


def reconcile_exports(
    export_lines: DataFrame, records: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compare each export line with the latest feed record for its country and period, and add a ``status``."""
    join_keys = ["iso2", "period_start", "period_end"]
    feed = phase_feed.flatten(records).selectExpr(
        "country AS iso2",
        "period_from AS period_start",
        "period_to AS period_end",
        "record_id",
        "phase_3plus AS feed_people",
    )
    feed = latest_per_key(
        lookup(feed, countries.select("iso2"), ["iso2"], "left_semi"),
        join_keys,
        ["record_id"],
    )
    resolved_lines = resolve_name(
        export_lines, countries, "country", {"iso_code": "iso3", "iso2": "iso2"}
    )
    return lookup(resolved_lines, feed, join_keys).selectExpr(
        "download_id",
        "line_no",
        "country",
        f"nullif(iso_code, '{NOT_FOUND}') AS iso_code",
        "phase_3plus AS export_people",
        "feed_people",
        f"""CASE WHEN iso_code = '{NOT_FOUND}' THEN 'unresolved'
                 WHEN record_id IS NULL THEN 'no_record'
                 WHEN phase_3plus = feed_people THEN 'equal'
                 WHEN phase_3plus != feed_people THEN 'differs'
                 ELSE 'incomplete' END AS status""",
    )


def build_alerts(records: DataFrame) -> DataFrame:
    """Build alert rows from complete records.

    A record triggers a ``crisis`` alert if at least 20% of the analysed population is in phase 3 or above, and
    a ``catastrophe`` alert if anyone is in phase 5.
    """
    alert_rules_sql = """stack(2,
        'crisis', phase_3plus, 5 * phase_3plus >= analysed,
        'catastrophe', phase_5, phase_5 > 0) AS (kind, people, raised)"""
    alerts = (
        phase_feed.filter_complete_records(records)
        .selectExpr("*", alert_rules_sql)
        .filter("raised")
    )
    return select_strict(
        alerts, [*ALERT_KEY, "record_id", "fetched_at", "people"], "phase_records"
    )


def first_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts by area, period and kind, keeping the earliest."""
    return first_per_key(alerts, ALERT_KEY, ["fetched_at", "record_id"])
