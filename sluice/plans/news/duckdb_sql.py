"""DuckDB reference queries used to test the news jobs that do not parse XML."""

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"

IPO_DATES = f"""
WITH latest AS (
    SELECT *, try_cast(payload AS JSON) -> '$.hasIPODate' AS stated
    FROM company_lookups WHERE status_code = 200
    QUALIFY row_number() OVER (
        PARTITION BY org_perm_id ORDER BY fetched_at DESC, lookup_id DESC
    ) = 1
), texts AS (
    SELECT *, CASE WHEN json_type(stated) = 'VARCHAR' THEN nullif(stated ->> '$', '') END AS text
    FROM latest
)
SELECT org_perm_id, lookup_id,
       CASE WHEN try_cast(text[:10] AS DATE) >= DATE '0001-01-01' AND regexp_full_match(text,
                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
                || '([T ]{_TIME_PATTERN}(:[0-5][0-9]([.][0-9]+)?)?(Z|[+-]{_TIME_PATTERN})?)?')
            THEN text[:10] ELSE text END AS ipo_date
FROM texts
"""

DICTIONARY_ISSUES = r"""
WITH phrases AS (
    SELECT *, nullif(array_to_string(regexp_extract_all(lower(alias), '[\p{L}\p{Nd}]+'), ' '), '')
              AS phrase
    FROM entity_aliases WHERE org_perm_id IS NOT NULL
), owned AS (
    SELECT *, count(DISTINCT org_perm_id) OVER (PARTITION BY entity_type, phrase) AS owners
    FROM phrases
)
SELECT entity_type, org_perm_id, count(DISTINCT phrase) AS aliases,
       count(DISTINCT phrase) FILTER (owners > 1) AS shared_aliases,
       count(DISTINCT (org_name, ticker_symbol, is_public)) AS profiles,
       concat_ws(', ',
           CASE WHEN aliases = 0 THEN 'no_alias'
                WHEN shared_aliases = aliases THEN 'only_shared_aliases' END,
           CASE WHEN profiles > 1 THEN 'conflicting_profiles' END) AS problems
FROM owned GROUP BY entity_type, org_perm_id HAVING problems != ''
"""
