"""DuckDB reference queries that the tests compare with each streaming job's final output."""

from sluice.plans.feed.duckdb_sql import CHECKED_FEED, CLEAN_FEED

CURRENT_FINDINGS_SQL = f"{CHECKED_FEED} SELECT error_type, error_message FROM findings"

HOURLY_METRICS_SQL = f"""{CLEAN_FEED}
SELECT coalesce(r.broker, '(none)') AS broker,
       timezone('UTC', date_trunc('hour', timezone('UTC', meta_ingested_at))) AS hour_start,
       count(*) AS records, count(DISTINCT meta_filename) AS files,
       count(*) FILTER (r.broker IS NULL OR stock_id IS NULL OR date IS NULL) AS null_keys,
       count(*) FILTER (measure_one IS NULL OR measure_two IS NULL) AS null_measures,
       count(*) FILTER (measure_one = 1.0) AS exact_ones,
       max(ingest_date - date)::INT AS max_lag_days
FROM (SELECT DISTINCT * FROM raw) r GROUP BY 1, 2
"""

OUTLIER_ALERTS_SQL = f"""{CLEAN_FEED}
SELECT broker, stock_id, trading_datetime, measure, measure_value, count(*) OVER w AS history_rows,
       abs(measure_value - avg(measure_value) OVER w) / stddev_pop(measure_value) OVER w AS z_score
FROM measured WHERE measure_value IS NOT NULL
WINDOW w AS (PARTITION BY broker, stock_id, measure
             ORDER BY meta_ingested_at, meta_filename, row_ordinal
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY history_rows >= 20 AND min(measure_value) OVER w < max(measure_value) OVER w
    AND z_score > 5
"""
