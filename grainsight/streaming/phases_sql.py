"""DuckDB SQL equivalents of the final state of the phase feed streams."""

from grainsight.plans.phases_sql import (
    LATEST_RECORDS,
    MEASURABLE_RECORDS,
    SNAPSHOT_COLUMNS,
)

STREAM_PHASE_SNAPSHOT = f"SELECT {SNAPSHOT_COLUMNS}, record_id FROM {LATEST_RECORDS}"

STREAM_PHASE_ALERTS = f"""
WITH raised AS (
    SELECT *, 'crisis' AS kind, phase_3plus AS people FROM {MEASURABLE_RECORDS} WHERE 5 * phase_3plus >= analysed
    UNION ALL
    SELECT *, 'catastrophe', phase_5 FROM {MEASURABLE_RECORDS} WHERE phase_5 > 0)
SELECT country, to_date, kind, record_id, fetched_at, people FROM raised
QUALIFY row_number() OVER (PARTITION BY country, to_date, kind ORDER BY fetched_at, record_id) = 1"""
