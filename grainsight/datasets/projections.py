"""Parse population projection API responses: JSON arrays with one record per country and period."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode

from grainsight.functions.records import parse_json_array
from grainsight.operators.columns import require_columns
from grainsight.operators.filters import filter_values
from grainsight.operators.reshape import unpivot_record
from grainsight.runtime import repartition_small_input

# Record fields to unpivot into rows.
INDICATORS = (
    "projected_period_dates",
    "population",
    "phase1_population_projected",
    "phase2_population_projected",
    "phase3_population_projected",
    "phase4_population_projected",
    "phase5_population_projected",
)


def parse_records(responses: DataFrame) -> DataFrame:
    """Explode valid responses into ``response_id``, a 1-based ``record_no`` and a ``record`` struct of strings."""
    require_columns(responses.columns, ["response_id", "body"], "population_responses")
    records = repartition_small_input(responses).select(
        "response_id", posexplode(_parse_response_body()).alias("place", "record")
    )
    return records.selectExpr("response_id", "place + 1 AS record_no", "record")


def get_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return responses whose full body is not a valid JSON array of objects."""
    return responses.filter(_parse_response_body().isNull())


def unpivot_indicators(
    responses: DataFrame, countries: Collection[str] | None = None
) -> DataFrame:
    """Return one row per record and indicator, optionally filtered to the given country codes."""
    records = filter_values(
        parse_records(responses).selectExpr("*", "record.country"), "country", countries
    )
    unpivoted_df = unpivot_record(records, "record", INDICATORS)
    return unpivoted_df.select(
        "response_id", "record_no", "indicator", "value", "country"
    )


def _parse_response_body() -> Column:
    fields = ", ".join(f"{name}: string" for name in ("country", *INDICATORS))
    return parse_json_array("body", f"struct<{fields}>")
