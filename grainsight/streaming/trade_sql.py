"""DuckDB SQL equivalents of the final state of the trade report streams."""

from grainsight.plans.fertilizer_sql import DEPENDENCE, FLOW_MEANS, KEYED_FACTS

STREAM_IMPORT_DEPENDENCE = f"""
WITH pairs AS (
    SELECT area, fertiliser, count(*) AS row_count, max(fetched_at) AS last_fetched_at, {FLOW_MEANS}
    FROM {KEYED_FACTS} WHERE year BETWEEN 2017 AND 2019 GROUP BY ALL)
SELECT area, fertiliser, row_count, last_fetched_at, {DEPENDENCE} AS dependence FROM pairs"""

STREAM_FEED_MONITOR = """
SELECT fetched_at::date AS fetch_date, count(*) AS row_count,
       count(*) FILTER (area IS NULL OR element IS NULL OR item IS NULL OR year IS NULL) AS incomplete_rows,
       count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (value < 0) AS negative_values
FROM (SELECT DISTINCT * FROM fertilizer_facts) GROUP BY ALL"""
