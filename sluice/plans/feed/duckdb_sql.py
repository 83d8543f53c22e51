"""DuckDB reference queries for the feed jobs. Tests compare job output against their results."""

CLEAN_FEED = """
WITH RECURSIVE raw AS (
    SELECT source AS broker, id AS stock_id, date,
           timezone('UTC', date::TIMESTAMP) AS trading_datetime,
           CASE WHEN isfinite(measure_one) THEN measure_one END AS measure_one, measure_two,
           row_ordinal, meta_sha1_hash, meta_filename, meta_ingested_at,
           timezone('UTC', meta_ingested_at)::DATE AS ingest_date,
           CASE WHEN id IS NULL THEN 1
                WHEN source = 'A' AND measure_one = 1.0 THEN 2
                WHEN source IS NULL OR date IS NULL THEN 3 END AS dropped_by
    FROM loan_records
), usable AS (
    SELECT *, row_number() OVER (
        PARTITION BY broker, stock_id, date ORDER BY meta_ingested_at, meta_filename, row_ordinal
    ) AS copy_no
    FROM raw WHERE dropped_by IS NULL
), feed AS (
    SELECT * FROM usable WHERE copy_no = 1
), measured AS (
    SELECT *, 'measure_one' AS measure, measure_one AS measure_value FROM feed
    UNION ALL
    SELECT *, 'measure_two', measure_two FROM feed
)"""

_KEY = "broker, stock_id, trading_datetime"
_TIME = "date || ' 00:00:00+00:00'"
_SERIES = "PARTITION BY broker, stock_id ORDER BY date"
_TRANSFORMED = f"""{_KEY}, measure_one, measure_two,
    year(date)::INT AS stats__year, month(date)::INT AS stats__month, day(date)::INT AS stats__day,
    (isodow(date) - 1)::INT AS stats__dow, (isodow(date) > 5)::INT AS stats__is_weekend,
    meta_sha1_hash, meta_filename, meta_ingested_at"""

# Data quality checks, evaluated independently for each ``part`` of a table named ``checked``.
_CHECKS = f"""
, volumes AS (
    SELECT part, broker, count(*) AS n_rows,
           greatest(avg(count(*)) OVER w - 2 * stddev_pop(count(*)) OVER w, 1) AS threshold
    FROM checked GROUP BY part, broker WINDOW w AS (PARTITION BY part)
), low_volume AS (
    SELECT *, 'BROKER_ISSUE' AS error_type,
           'Broker ' || broker || ' count: ' || n_rows || ' (below threshold)' AS error_message
    FROM volumes WHERE n_rows < threshold - 1e-9
), null_measures AS (
    SELECT part, {_KEY},
           concat_ws(', ', CASE WHEN measure_one IS NULL THEN 'measure_one' END,
                           CASE WHEN measure_two IS NULL THEN 'measure_two' END) AS null_measures,
           'NULL_VALUE_ISSUE' AS error_type,
           'Null measure(s) ' || null_measures || ' found: stock_id=' || stock_id
               || ', broker=' || broker || ', trading_datetime=' || {_TIME} AS error_message
    FROM checked WHERE measure_one IS NULL OR measure_two IS NULL
), scored AS (
    SELECT *, abs(measure_value - avg(measure_value) OVER w) / stddev_pop(measure_value) OVER w AS z
    FROM (
        SELECT *, 'measure_one' AS measure, measure_one AS measure_value,
               CASE WHEN measure_one::VARCHAR LIKE '%e-%'
                    THEN rtrim(measure_one::VARCHAR::DECIMAL(38, 30)::VARCHAR, '0')
                    ELSE measure_one::VARCHAR END AS value_text
        FROM checked
        UNION ALL
        SELECT *, 'measure_two', measure_two, measure_two::VARCHAR FROM checked
    )
    WINDOW w AS (PARTITION BY part, broker, stock_id, measure)
    QUALIFY count(measure_value) OVER w = count(*) OVER w
        AND min(measure_value) OVER w < max(measure_value) OVER w
), outliers AS (
    SELECT part, {_KEY}, measure, measure_value, z AS z_score, 'Z_SCORE_ISSUE' AS error_type,
           'Potential outlier: broker=' || broker || ', stock_id=' || stock_id
               || ', trading_datetime=' || {_TIME} || ', measure=' || measure
               || ', value=' || value_text || ', z_score=' || printf('%.2f', z) AS error_message
    FROM scored WHERE z > 5
), exact_ones AS (
    SELECT part, {_KEY}, 'MEASURE_ONE_ISSUE' AS error_type,
           'measure_one exactly 1.0: broker=' || broker || ', stock_id=' || stock_id
               || ', trading_datetime=' || {_TIME} AS error_message
    FROM checked WHERE measure_one = 1.0
), calendar AS (
    SELECT part, broker, stock_id,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM checked GROUP BY part, broker, stock_id
), missing AS (
    SELECT part, broker, stock_id, date AS missing_date, 'MISSING_DATA_ISSUE' AS error_type,
           'Missing data for broker=' || broker || ', stock_id=' || stock_id
               || ' on date: ' || date AS error_message
    FROM calendar ANTI JOIN checked USING (part, broker, stock_id, date) WHERE isodow(date) <= 5
), findings AS (
    SELECT 1 AS check_no, * FROM low_volume
    UNION ALL BY NAME SELECT 3 AS check_no, * FROM null_measures
    UNION ALL BY NAME SELECT 4 AS check_no, * FROM outliers
    UNION ALL BY NAME SELECT 5 AS check_no, * FROM exact_ones
    UNION ALL BY NAME SELECT 6 AS check_no, * FROM missing
)"""

CHECKED_FEED = f"{CLEAN_FEED}, checked AS (SELECT *, 0 AS part FROM feed) {_CHECKS}"

TRANSFORMED_FEED = f"{CLEAN_FEED} SELECT {_TRANSFORMED} FROM feed"

SORTED_EXPORT = f"""{CLEAN_FEED}
SELECT row_number() OVER (ORDER BY broker, stock_id, date DESC) AS row_no, {_TRANSFORMED} FROM feed
"""

CLEANING_AUDIT = f"""{CLEAN_FEED}, fates AS (
    SELECT dropped_by AS fate FROM raw WHERE dropped_by IS NOT NULL
    UNION ALL
    SELECT CASE WHEN copy_no > 1 THEN 4 ELSE 5 END FROM usable
)
SELECT step_no, step,
       (SELECT count(*) FROM fates WHERE fate >= step_no) AS rows_in,
       (SELECT count(*) FROM fates WHERE fate = step_no) AS rows_dropped,
       (SELECT count(*) FROM fates WHERE fate > step_no) AS rows_out
FROM (VALUES (1, 'blank_id'), (2, 'sentinel'), (3, 'null_key'), (4, 'duplicate')) t(step_no, step)
"""

DUPLICATE_CONFLICTS = f"""{CLEAN_FEED}
SELECT {_KEY}, count(*) AS n_rows, count(DISTINCT (measure_one, measure_two)) AS variants,
       first(measure_one ORDER BY copy_no) AS kept_measure_one,
       first(measure_two ORDER BY copy_no) AS kept_measure_two,
       last(measure_one ORDER BY copy_no) AS last_measure_one,
       last(measure_two ORDER BY copy_no) AS last_measure_two
FROM usable GROUP BY {_KEY} HAVING variants >= 2
"""

LOW_VOLUME_BROKERS = f"{CHECKED_FEED} SELECT * EXCLUDE (part) FROM low_volume"
NULL_MEASURES = f"{CHECKED_FEED} SELECT * EXCLUDE (part) FROM null_measures"
OUTLIERS = f"{CHECKED_FEED} SELECT * EXCLUDE (part) FROM outliers"
EXACT_ONES = f"{CHECKED_FEED} SELECT * EXCLUDE (part) FROM exact_ones"
MISSING_WEEKDAYS = f"{CHECKED_FEED} SELECT * EXCLUDE (part) FROM missing"

BROKEN_KEYS = """
WITH nulls AS (
    SELECT concat_ws(', ',
        'broker: ' || nullif(count(*) - count(source), 0),
        'stock_id: ' || nullif(count(*) - count(id), 0),
        'trading_datetime: ' || nullif(count(*) - count(date), 0)) AS listed
    FROM loan_records
), repeated AS (
    SELECT source, id, date, count(*) AS n FROM loan_records GROUP BY ALL HAVING n > 1
)
SELECT 'null_keys' AS problem, 'PRIMARY_KEY_ISSUE' AS error_type,
       'Primary key columns contain null values: ' || listed AS error_message
FROM nulls WHERE listed != ''
UNION ALL
SELECT 'duplicates', 'PRIMARY_KEY_ISSUE',
       'Primary key constraint violated. Found ' || sum(n) || ' duplicate  records across '
           || count(source || id || date) || ' groups.'
FROM repeated HAVING count(*) > 0
"""

NUMBERED_FINDINGS = f"""{CHECKED_FEED}
SELECT row_number() OVER (
           ORDER BY check_no, broker, stock_id, measure, missing_date,
                    CASE WHEN check_no = 4 THEN trading_datetime END, trading_datetime DESC
       ) AS finding_no, error_type, error_message
FROM findings
"""

FINDINGS_SUMMARY = f"""{CHECKED_FEED}
SELECT error_type, count(error_message) AS findings,
       row_number() OVER (ORDER BY count(error_message) DESC, listed)::INT AS sort_no
FROM (VALUES (1, 'BROKER_ISSUE'), (2, 'PRIMARY_KEY_ISSUE'), (3, 'NULL_VALUE_ISSUE'),
             (4, 'Z_SCORE_ISSUE'), (5, 'MEASURE_ONE_ISSUE'), (6, 'MISSING_DATA_ISSUE')
     ) types(listed, error_type)
LEFT JOIN findings USING (error_type) GROUP BY error_type, listed
"""

DELIVERY_VERDICTS = f"""{CLEAN_FEED}, checked AS (
    SELECT *, (meta_filename, meta_ingested_at) AS part FROM usable
    QUALIFY row_number() OVER (PARTITION BY part, broker, stock_id, date ORDER BY row_ordinal) = 1
) {_CHECKS}, deliveries AS (
    SELECT DISTINCT meta_filename, meta_ingested_at, (meta_filename, meta_ingested_at) AS part
    FROM raw
), found AS (
    SELECT part, count(*) AS n, string_agg(DISTINCT error_type, ',' ORDER BY error_type) AS types
    FROM findings GROUP BY part
)
SELECT meta_filename, meta_ingested_at, coalesce(kept, 0) AS clean_rows, coalesce(n, 0) AS findings,
       coalesce(types, '') AS error_types, n IS NULL AS passed
FROM deliveries
LEFT JOIN (SELECT part, count(*) AS kept FROM checked GROUP BY part) USING (part)
LEFT JOIN found USING (part)
"""

DAILY_LEDGER = f"""{CLEAN_FEED}
SELECT ingest_date, count(*) AS rows_offered, count(dropped_by) AS rows_dropped,
       coalesce(inserted, 0) AS rows_inserted,
       rows_offered - rows_dropped - rows_inserted AS rows_ignored,
       (sum(coalesce(inserted, 0)) OVER (ORDER BY ingest_date))::BIGINT AS table_rows
FROM raw
LEFT JOIN (SELECT ingest_date, count(*) AS inserted FROM feed GROUP BY ALL) USING (ingest_date)
GROUP BY ingest_date, inserted
"""

RESTATED_FEED = f"""{CLEAN_FEED}
SELECT {_KEY}, measure_one, measure_two,
       count(DISTINCT (meta_filename, meta_ingested_at)) OVER w AS deliveries,
       min(meta_ingested_at) OVER w AS first_ingested_at,
       meta_sha1_hash, meta_filename, meta_ingested_at
FROM usable WINDOW w AS (PARTITION BY {_KEY})
QUALIFY row_number() OVER (w ORDER BY meta_ingested_at DESC, meta_filename DESC, row_ordinal) = 1
"""

UNLISTED_VALUES = f"""{CLEAN_FEED}, faults AS (
    SELECT *, 'unknown_broker' AS problem FROM feed ANTI JOIN brokers USING (broker)
    UNION ALL
    SELECT *, 'unknown_stock' FROM feed ANTI JOIN securities USING (stock_id)
    UNION ALL
    SELECT feed.*, 'outside_listing' FROM feed JOIN securities USING (stock_id)
    WHERE date < listed_on OR date > delisted_on
)
SELECT broker, stock_id, problem, count(*) AS n_rows, min(date) AS first_date, max(date) last_date
FROM faults GROUP BY ALL
"""

STALE_RUNS = f"""{CLEAN_FEED}, marked AS (
    SELECT *, CASE WHEN measure_one = lag(measure_one) OVER w
                    AND measure_two = lag(measure_two) OVER w THEN 0 ELSE 1 END AS opens
    FROM feed WINDOW w AS ({_SERIES})
), runs AS (
    SELECT *, sum(opens) OVER ({_SERIES}) AS run FROM marked
)
SELECT broker, stock_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       measure_one, measure_two
FROM runs GROUP BY broker, stock_id, run, measure_one, measure_two HAVING n_rows >= 4
"""

CHRONOLOGY_PROBLEMS = f"""{CLEAN_FEED}
SELECT {_KEY}, CASE WHEN ingest_date < date THEN 'future' ELSE 'out_of_order' END AS problem,
       (ingest_date - date)::INT AS lag_days, meta_filename
FROM feed
WHERE ingest_date < date OR EXISTS (
    SELECT 1 FROM feed other
    WHERE other.broker = feed.broker AND other.stock_id = feed.stock_id
      AND other.ingest_date >= other.date AND other.date > feed.date
      AND other.meta_ingested_at < feed.meta_ingested_at
)
"""

HARDCODED_VALUES = f"""{CLEAN_FEED}
SELECT broker, measure, measure_value, count(*) AS n_rows, count(DISTINCT stock_id) AS stocks,
       count(*) / sum(count(*)) OVER (PARTITION BY broker, measure) AS share
FROM (
    SELECT broker, stock_id, 'measure_one' AS measure, measure_one AS measure_value FROM raw
    UNION ALL
    SELECT broker, stock_id, 'measure_two', measure_two FROM raw
)
WHERE broker IS NOT NULL AND stock_id IS NOT NULL AND measure_value IS NOT NULL
GROUP BY broker, measure, measure_value QUALIFY share >= 0.01 AND stocks >= 3
"""

ROLLING_OUTLIERS = f"""{CLEAN_FEED}
SELECT {_KEY}, measure, measure_value, avg(measure_value) OVER w AS baseline_mean,
       abs(measure_value - baseline_mean) / stddev_pop(measure_value) OVER w AS z_score
FROM measured WHERE measure_value IS NOT NULL
WINDOW w AS (PARTITION BY broker, stock_id, measure ORDER BY date
             ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND min(measure_value) OVER w < max(measure_value) OVER w
    AND z_score > 5
"""

CLIPPED_OUTLIERS = f"""{CLEAN_FEED}, passes AS (
    SELECT {_KEY}, measure, measure_value, 0 AS round_no, 0::DOUBLE AS z_score, true AS goes_on
    FROM measured WHERE measure_value IS NOT NULL
    UNION ALL
    SELECT *, max(z_score) OVER (PARTITION BY broker, stock_id, measure) > 5
    FROM (
        SELECT {_KEY}, measure, measure_value, round_no + 1,
               abs(measure_value - avg(measure_value) OVER w) / stddev_pop(measure_value) OVER w
                   AS z_score
        FROM passes WHERE goes_on AND passes.z_score <= 5
        WINDOW w AS (PARTITION BY broker, stock_id, measure)
        QUALIFY min(measure_value) OVER w < max(measure_value) OVER w
    )
)
SELECT * EXCLUDE (goes_on) FROM passes WHERE z_score > 5
"""

BROKER_DISAGREEMENT = f"""{CLEAN_FEED}
SELECT {_KEY}, measure_one, count(*) OVER w AS n_brokers, median(measure_one) OVER w AS consensus,
       measure_one - consensus AS deviation
FROM feed WHERE measure_one IS NOT NULL WINDOW w AS (PARTITION BY stock_id, date)
QUALIFY n_brokers >= 3 AND abs(deviation) > 1.0
"""

VOLUME_DROPS = f"""{CLEAN_FEED}, calendar AS (
    SELECT broker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM feed GROUP BY broker
), days AS (
    SELECT broker, date AS trading_date, count(stock_id) AS n_rows
    FROM calendar LEFT JOIN feed USING (broker, date) WHERE isodow(date) <= 5 GROUP BY ALL
)
SELECT *, median(n_rows) OVER w AS usual_rows FROM days
WINDOW w AS (PARTITION BY broker ORDER BY trading_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 10 AND n_rows < usual_rows / 2
"""

METRICS_ROLLUP = f"""{CLEAN_FEED}
SELECT ['broker_month', 'broker', 'month', 'total'][grouping(m.broker, month) + 1] AS grain,
       coalesce(m.broker, 'ALL') AS broker, coalesce(month, 'ALL') AS trading_month, measure,
       count(*) AS n_rows, count(DISTINCT stock_id) AS stocks,
       avg((measure_value IS NULL)::INT) AS null_rate, avg(measure_value) AS mean_value,
       stddev_pop(measure_value) AS stddev_value,
       min(measure_value) AS min_value, max(measure_value) AS max_value
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM measured) m
GROUP BY measure, CUBE (m.broker, month)
"""

BROKER_SCORECARD = f"""{CHECKED_FEED}, events AS (
    SELECT broker, date, 'raw' AS kind FROM raw WHERE broker IS NOT NULL AND date IS NOT NULL
    UNION ALL
    SELECT broker, date, 'clean' FROM feed
    UNION ALL
    SELECT broker, coalesce(missing_date, timezone('UTC', trading_datetime)::DATE), error_type
    FROM findings WHERE check_no > 1
)
SELECT broker, strftime(date, '%Y-%m') AS trading_month,
       count(*) FILTER (kind = 'raw') AS raw_rows,
       count(*) FILTER (kind = 'clean') AS clean_rows,
       count(*) FILTER (kind = 'NULL_VALUE_ISSUE') AS null_findings,
       count(*) FILTER (kind = 'Z_SCORE_ISSUE') AS outlier_findings,
       count(*) FILTER (kind = 'MEASURE_ONE_ISSUE') AS exact_one_findings,
       count(*) FILTER (kind = 'MISSING_DATA_ISSUE') AS missing_weekdays,
       avg(CASE WHEN kind = 'MISSING_DATA_ISSUE' THEN 0
                WHEN kind = 'clean' AND isodow(date) <= 5 THEN 1 END) AS completeness
FROM events GROUP BY ALL
"""

FILLED_GAPS = f"""{CHECKED_FEED}, completed AS (
    SELECT broker, stock_id, date, measure_one AS one, measure_two AS two, false AS is_inserted
    FROM feed
    UNION ALL
    SELECT broker, stock_id, missing_date, NULL, NULL, true FROM missing
)
SELECT broker, stock_id, timezone('UTC', date::TIMESTAMP) AS trading_datetime,
       last_value(one IGNORE NULLS) OVER w AS measure_one,
       last_value(two IGNORE NULLS) OVER w AS measure_two, is_inserted,
       (date - max(date) FILTER (one IS NOT NULL) OVER w)::INT AS measure_one_age_days
FROM completed WINDOW w AS ({_SERIES})
"""

MODEL_FEATURES = f"""{CLEAN_FEED}
SELECT {_KEY}, measure_one, measure_two, (isodow(date) - 1)::INT AS stats__dow,
       lag(measure_one) OVER w AS prev_measure_one,
       (date - lag(date) OVER w)::INT AS days_since_prev,
       avg(measure_one) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS measure_one_mean5,
       (measure_two::HUGEINT - min(measure_two) OVER w)
           / nullif(max(measure_two::HUGEINT) OVER w - min(measure_two) OVER w, 0)
           AS measure_two_scaled
FROM feed WINDOW w AS ({_SERIES})
"""

GAP_CAUSES = f"""{CHECKED_FEED}
SELECT *, (SELECT count(*) FROM feed WHERE date = missing_date AND broker = m.broker) broker_quotes,
       (SELECT count(*) FROM feed WHERE date = missing_date) AS market_quotes,
       CASE WHEN missing_date NOT IN (SELECT date FROM feed) THEN 'no_market'
            WHEN EXISTS (FROM feed WHERE date = missing_date AND broker = m.broker) THEN 'partial'
            ELSE 'broker_outage' END AS cause
FROM (SELECT broker, missing_date, count(*) AS missing_series FROM missing GROUP BY ALL) m
"""

BROKER_BIAS = f"""{CLEAN_FEED}, gaps AS (
    SELECT own.broker, date, own.measure_one - median(peer.measure_one) AS gap
    FROM feed own JOIN feed peer USING (stock_id, date) WHERE peer.broker != own.broker
    GROUP BY own.broker, stock_id, date, own.measure_one
)
SELECT broker, strftime(date, '%Y-%m') AS trading_month, count(*) AS n_rows,
       avg(gap) AS mean_gap, avg(abs(gap)) AS mean_absolute_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
"""

ROLLBACK_LOG = f"""{CLEAN_FEED}, withdrawn AS (
    SELECT meta_sha1_hash FROM feed WHERE measure_one = 1.0
), restored AS (
    SELECT * FROM usable ANTI JOIN withdrawn USING (meta_sha1_hash)
    QUALIFY copy_no = min(copy_no) OVER (PARTITION BY {_KEY})
)
SELECT {_KEY}, if(r.copy_no IS NULL, 'deleted', 'replaced') AS action,
       f.measure_one AS old_measure_one, f.measure_two AS old_measure_two,
       f.meta_sha1_hash AS old_sha1_hash, r.measure_one AS new_measure_one,
       r.measure_two AS new_measure_two, r.meta_sha1_hash AS new_sha1_hash
FROM feed f LEFT JOIN restored r USING ({_KEY})
WHERE f.meta_sha1_hash IN (FROM withdrawn)
"""

STAGE_AUDIT = f"""{CLEAN_FEED}
SELECT 'feed' AS family, 'parsed' AS stage, meta_sha1_hash AS unit, count(*) AS n_rows,
       count(measure_one) + count(measure_two) AS control_total
FROM raw GROUP BY meta_sha1_hash
UNION ALL
SELECT 'feed', 'transformed', meta_sha1_hash, count(*), count(measure_one) + count(measure_two)
FROM feed GROUP BY meta_sha1_hash
UNION ALL
SELECT 'feed', 'validation_results', error_type, count(*), sum(length(error_message))::BIGINT
FROM ({NUMBERED_FINDINGS}) GROUP BY error_type
"""
