"""DuckDB reference queries that the tests use to verify the output of the corpus jobs."""

FILTER_ORDER_AUDIT = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(min(doc_id) OVER (PARTITION BY whole) < doc_id, 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5
),
counts AS (
    SELECT part, filter_order, step::INT AS step, letter,
           count(*) FILTER (arrives AND NOT fails) AS kept,
           count(*) FILTER (arrives AND fails) AS removed,
           count(*) FILTER (fails AND NOT arrives) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (arrives AND fails AND quality = 1) AS good_lost,
           count(*) FILTER (arrives AND fails AND toxic = 1) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT * EXCLUDE letter, (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
"""
