"""Food insecurity (IPC) phase jobs for the live feed, manually downloaded exports and projections."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from grainsight.analysis import phase_history, phases
from grainsight.datasets import phase_exports, phase_feed, projections
from grainsight.functions.dates import DateLike, format_month_label
from grainsight.functions.phases import PHASES, RANKED_PHASES
from grainsight.operators.batches import split_by_range
from grainsight.operators.columns import select_strict
from grainsight.operators.filters import filter_range, filter_values
from grainsight.operators.ranking import top_k_per_measure
from grainsight.runtime import folder_or_new, materialize, run_concurrently
from grainsight.sources.inputs import read_input
from grainsight.sources.keyed_table import KeyedTable
from grainsight.sources.sinks import report_rejects, write_csv
from grainsight.sources.tables import read_table, write_table

AS_OF = "2022-06-17"
RANKING_SIZE = 16

SNAPSHOT_OUTPUT = "ipc_data"
RANKING_OUTPUTS = {phase: f"ipc_{phase}" for phase in RANKED_PHASES}

_RANKING_DETAILS = ("period_start", "period_end", "source")


def phase_analyses(
    spark: SparkSession, data_dir: str, *, landed: str | None = None
) -> DataFrame:
    """Flatten each nested feed record into one typed row with country codes, dates and source."""
    flattened = phase_feed.flatten(read_input(spark, data_dir, "phase_records", landed))
    return phase_feed.add_country(
        flattened, read_table(spark, data_dir, "countries")
    ).selectExpr(
        "record_id",
        "country AS iso2",
        "iso_code",
        "country_name",
        "from_date",
        "to_date",
        "year",
        "source",
        *PHASES,
        "condition",
    )


def phase_snapshot(
    spark: SparkSession, data_dir: str, *, landed: str | None = None
) -> DataFrame:
    """Return the latest analysis for each area, even if it has expired."""
    records = read_input(spark, data_dir, "phase_records", landed)
    return phase_feed.snapshot(records, read_table(spark, data_dir, "countries"))


def phase_snapshot_valid(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike = AS_OF,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the latest analysis for each area if it is still valid on ``as_of``. Writes ``IPC_table``."""
    records = read_input(spark, data_dir, "phase_records", landed)
    snapshot = materialize(
        phase_feed.snapshot(
            records, read_table(spark, data_dir, "countries"), valid_on=as_of
        )
    )
    write_csv(
        snapshot, f"{folder_or_new(spark, output_dir)}/IPC_table", order_by=["iso_code"]
    )
    return snapshot


def filter_still_valid(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return all analyses that are valid on ``as_of``, not just the latest per area."""
    valid_df = phase_feed.filter_still_valid(
        phase_feed.flatten(read_table(spark, data_dir, "phase_records")), as_of
    )
    return valid_df.selectExpr(
        "record_id", "country", "source", "from_date", "to_date", "phase_3plus"
    )


def phase_rankings_live(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = RANKING_SIZE,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the top areas by number of people in each phase, using the live feed's latest snapshot.

    Writes the snapshot as ``ipc_data`` and the rankings as ``ipc_phase_2`` to ``ipc_phase_3plus``.
    """
    output_dir = folder_or_new(spark, output_dir)
    month_labels = {name: format_month_label(name) for name in ("from_date", "to_date")}
    snapshot = materialize(
        phase_snapshot(spark, data_dir, landed=landed).withColumns(month_labels)
    )
    ranked = top_k_per_measure(
        snapshot, RANKED_PHASES, count, ["iso_code"], positive_only=True
    ).selectExpr(
        "measure AS phase",
        "position",
        "iso_code",
        "country_name AS country",
        "value AS people",
        "from_date AS period_start",
        "to_date AS period_end",
        "source",
    )
    rankings, _ = run_concurrently(
        spark,
        lambda: materialize(ranked),
        lambda: write_csv(
            snapshot, f"{output_dir}/{SNAPSHOT_OUTPUT}", order_by=["iso_code"]
        ),
    )
    # Each ranking has at most ``count`` rows, so it is safe to coalesce to a single file.
    _write_rankings(rankings.coalesce(1), output_dir)
    return rankings


def phase_regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up people in crisis or worse to region, continent and world level, from each area's latest analysis."""
    records = read_table(spark, data_dir, "phase_records")
    return phases.compute_regional_totals(
        records, read_table(spark, data_dir, "countries")
    )


def phase_validity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time totals of the valid snapshot for each month, using only records fetched by then."""
    return phases.compute_valid_totals_by_month(
        read_table(spark, data_dir, "phase_records")
    )


def phase_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in the number and share of people in crisis between consecutive analyses of each area."""
    return phases.compute_crisis_changes(read_table(spark, data_dir, "phase_records"))


def phase_record_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the feed records and return one row per rule violation.

    Each record is written to exactly one of the tables ``phase_records_accepted`` and
    ``phase_records_quarantine``.
    """
    output_dir = folder_or_new(spark, output_dir)
    validated = phase_feed.with_validation_errors(
        read_table(spark, data_dir, "phase_records")
    )
    valid_df = validated.filter("size(problems) = 0").drop("problems")
    invalid_df = validated.filter("size(problems) > 0")
    _, quarantine = run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{output_dir}/phase_records_accepted"),
        lambda: write_table(invalid_df, f"{output_dir}/phase_records_quarantine"),
    )
    return quarantine.selectExpr("record_id", "explode(problems) AS problem", "country")


def phase_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    state_dir: str | None = None,
) -> DataFrame:
    """Maintain a version history of each area's latest analysis, upserting the feed in ``batches`` batches."""
    path = f"{folder_or_new(spark, state_dir)}/phase_history"
    history = KeyedTable(
        spark,
        path,
        phase_history.stored_schema(),
        phase_history.HISTORY_KEY,
        phase_history.merge_versions,
    )
    for batch in split_by_range(
        read_table(spark, data_dir, "phase_records"), "record_id", batches
    ):
        changes = phase_history.compute_version_changes(
            phase_history.get_live_versions(history.read()), batch
        )
        history.upsert(
            changes.selectExpr("*", f"{history.next_batch_id()}L AS revision"),
            unique=True,
        )
    return phase_history.get_live_versions(history.read())


def phase_export(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the cleaned lines of the export files. Lines with an invalid count are reported as rejects."""
    downloads = read_input(
        spark, data_dir, "downloads", landed, dataset=phase_exports.DATASET
    )
    valid_lines, invalid_lines = phase_exports.split_valid_and_invalid_lines(downloads)
    report_rejects(
        invalid_lines, folder_or_new(spark, output_dir), "phase_export_lines"
    )
    return valid_lines


def phase_rankings_export(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = RANKING_SIZE,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the top countries by number of people in each phase, per export file.

    Writes ``ipc_phase_2`` to ``ipc_phase_3plus``, overwriting the live rankings if they share ``output_dir``.
    """
    output_dir = folder_or_new(spark, output_dir)
    lines = phase_export(spark, data_dir, landed=landed, output_dir=output_dir)
    ranked = top_k_per_measure(
        lines, RANKED_PHASES, count, ["country", "line_no"], group=["download_id"]
    )
    columns = (
        "download_id",
        "measure AS phase",
        "position",
        "country",
        "value AS people",
        *_RANKING_DETAILS,
    )
    rankings = materialize(ranked.selectExpr(*columns))
    _write_rankings(rankings, output_dir, group=["download_id"])
    return rankings


def phase_totals(
    spark: SparkSession, data_dir: str, *, landed: str | None = None
) -> DataFrame:
    """Compute the total people and country count in each of phases 2 to 5, per export file."""
    lines = phase_exports.parse_valid_lines(
        read_input(spark, data_dir, "downloads", landed, dataset=phase_exports.DATASET)
    )
    return (
        lines.unpivot("download_id", list(PHASES[1:]), "phase", "people")
        .groupBy("download_id", "phase")
        .agg(
            expr("coalesce(sum(people), 0) AS people"),
            expr("count(people) AS countries"),
        )
    )


def phase_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each valid line of the export files against the live feed."""
    lines = materialize(
        phase_exports.parse_valid_lines(read_table(spark, data_dir, "downloads"))
    )
    records = read_table(spark, data_dir, "phase_records")
    return phases.reconcile_exports(
        lines, records, read_table(spark, data_dir, "countries")
    )


def projected_population(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = 2022,
    end_year: int = 2022,
    countries: Collection[str] | None = None,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Unpivot projection API responses into indicator/value rows. Malformed responses are reported as rejects."""
    responses = read_input(spark, data_dir, "population_responses", landed)
    responses = select_strict(
        responses, ["response_id", "year", "body"], "population_responses"
    )
    responses_in_range = filter_range(responses, "year", start_year, end_year)
    report_rejects(
        projections.get_malformed_responses(responses_in_range),
        folder_or_new(spark, output_dir),
        "population_responses",
    )
    return projections.unpivot_indicators(responses_in_range, countries)


def _write_rankings(
    rankings: DataFrame, output_dir: str, group: Sequence[str] = ()
) -> None:
    """Write one CSV output per phase, using the phase name as the header of the ``people`` column."""

    def write_phase(phase: str) -> None:
        columns = (*group, "country", "people", *_RANKING_DETAILS)
        write_csv(
            filter_values(rankings, "phase", phase),
            f"{output_dir}/{RANKING_OUTPUTS[phase]}",
            headers={name: phase if name == "people" else name for name in columns},
            order_by=[*group, "position"],
        )

    run_concurrently(
        rankings.sparkSession, *(partial(write_phase, phase) for phase in RANKED_PHASES)
    )
