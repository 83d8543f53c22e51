"""DuckDB reference queries for the delivery checks. Tests compare job output against them."""

_FILES = "(SELECT *, split_part(archive_path, '/', -1) AS file_name FROM feed_archives)"

DELIVERY_STATUS = f"""
WITH owed AS (
    SELECT *, unnest(generate_series(
        first_date, least(last_date, DATE '2024-04-19'), INTERVAL 1 DAY
    ))::DATE AS business_date
    FROM feed_schedules
)
SELECT feed_id, business_date, broker,
       timezone('UTC', business_date + to_minutes(due_minutes)) AS due_at,
       count(archive_path) AS files, min(arrived_at) AS first_arrived_at,
       CASE WHEN files = 0 THEN 'missing' WHEN first_arrived_at > due_at THEN 'late'
            ELSE 'on_time' END AS status
FROM owed LEFT JOIN {_FILES}
  ON lower(file_name) = lower(file_prefix || strftime(business_date, '_%Y%m%d.zip'))
WHERE isodow(business_date) <= 5
GROUP BY feed_id, business_date, broker, due_at
"""

UNEXPECTED_FILES = f"""
WITH named AS (
    SELECT archive_path, file_name, lower(split_part(file_name, '.', 1)) AS stem FROM {_FILES}
), matched AS (
    SELECT *, (
        SELECT min(feed_id) FROM feed_schedules
        WHERE stem = lower(file_prefix) || '_' || right(stem, 8)
          AND regexp_full_match(right(stem, 8), '[0-9]{{8}}')
    ) AS feed_id
    FROM named
)
SELECT archive_path, file_name,
       CASE WHEN feed_id IS NULL THEN 'unknown_name' ELSE 'changed_format' END AS problem, feed_id
FROM matched WHERE feed_id IS NULL OR lower(file_name) != stem || '.zip'
"""

REDELIVERIES = """
SELECT family, archive_path, sha1(content) AS meta_sha1_hash, row_number() OVER w AS copy_no,
       first_value(archive_path) OVER w AS first_path,
       first_value(arrived_at) OVER w AS first_arrived_at
FROM (
    SELECT 'feed' AS family, * FROM feed_archives UNION ALL SELECT 'papers', * FROM paper_archives
)
WINDOW w AS (PARTITION BY family, content ORDER BY arrived_at, archive_path)
QUALIFY copy_no > 1
"""
