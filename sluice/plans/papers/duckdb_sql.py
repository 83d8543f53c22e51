"""Reference DuckDB SQL for the paper jobs. The tests compare job output against these queries."""


def _json_string_sql(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def _words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+')"


_PAPERS = f"""
WITH RECURSIVE documents AS (
    SELECT *, try_cast(metadata AS JSON) AS meta, try_cast(body_text AS JSON) AS body
    FROM parsed_papers
), usable AS (
    SELECT *, meta ->> '$.title' AS title,
           coalesce(array_to_string(body ->> '$[*].text', ' '), '') AS full_text,
           row_number() OVER (
               PARTITION BY paper_id ORDER BY meta_ingested_at DESC, meta_filename DESC
           ) = 1 AS is_current
    FROM documents
    WHERE json_type(meta, '$.title') IN ('VARCHAR', 'NULL')
      AND json_type(meta, '$.authors') = 'ARRAY'
      AND list_distinct(json_type(meta, '$.authors[*]')) = ['OBJECT']
      AND json_type(body) = 'ARRAY'
      AND len([t FOR t IN json_type(body, '$[*].text') IF t = 'VARCHAR']) = json_array_length(body)
), all_authors AS (
    SELECT paper_id, author_pos::INT AS author_pos,
           concat_ws(' ', {_json_string_sql("author", "$.first")}, {_json_string_sql("author", "$.last")})
               AS author_name,
           nullif({_json_string_sql("author", "$.email")}, '') AS author_email,
           title, full_text, meta_sha1_hash, meta_filename, meta_ingested_at, is_current
    FROM usable, unnest(meta -> '$.authors[*]') WITH ORDINALITY listed(author, author_pos)
), papers AS (
    SELECT * FROM usable WHERE is_current
), authors AS (
    SELECT * EXCLUDE (is_current) FROM all_authors WHERE is_current
)"""

_TRIM_PATTERN = r"'^[\s\pZ]+|[\s\pZ]+$'"

_COUNTRIES = f"""{_PAPERS}, domains AS (
    SELECT paper_id, author_pos, author_email,
           CASE WHEN contains(author_email, '@') THEN nullif(rtrim(
               regexp_replace(lower(split_part(author_email, '@', -1)), {_TRIM_PATTERN}, '', 'g'), '.'
           ), '') END AS email_domain
    FROM authors WHERE author_email IS NOT NULL
), suffixes AS (
    SELECT country_code, lower(unnest(email_suffixes)) AS suffix FROM countries
), emails AS (
    SELECT *, (
        SELECT first(country_code ORDER BY len(suffix) DESC, country_code) FROM suffixes
        WHERE suffix != '' AND ends_with('.' || email_domain, '.' || suffix)
    ) AS country_code
    FROM domains
), names AS (
    SELECT DISTINCT country_code, {_words("name")} AS name_words
    FROM (SELECT *, unnest(list_append(other_names, country_name)) AS name FROM countries)
), name_tokens AS (
    SELECT *, unnest(name_words) AS word, unnest(range(len(name_words))) AS shift FROM names
), texts AS (
    SELECT paper_id, 'title' AS found_in, {_words("title")} AS words FROM papers
    UNION ALL
    SELECT paper_id, 'full_text', {_words("full_text")} FROM papers
), tokens AS (
    SELECT paper_id, found_in, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), matches AS (
    SELECT paper_id, found_in, country_code, place - shift AS start, max(place) AS stop
    FROM tokens JOIN name_tokens USING (word)
    GROUP BY paper_id, found_in, country_code, name_words, start HAVING count(*) = len(name_words)
), mentions AS (
    SELECT paper_id, country_code, found_in, count(DISTINCT start) AS mentions
    FROM matches m
    WHERE NOT EXISTS (
        SELECT 1 FROM matches o
        WHERE o.paper_id = m.paper_id AND o.found_in = m.found_in
          AND o.start <= m.start AND o.stop >= m.stop AND o.stop - o.start > m.stop - m.start
    )
    GROUP BY paper_id, country_code, found_in
    QUALIFY found_in = max(found_in) OVER (PARTITION BY paper_id)
), authored AS (
    SELECT paper_id, country_code, count(*) AS n FROM emails WHERE country_code IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT paper_id, country_code, country_name, found_in AS mentioned_in,
           coalesce(n, 0) AS email_authors
    FROM mentions FULL JOIN authored USING (paper_id, country_code)
    JOIN countries USING (country_code)
)"""

ALL_AUTHORS = f"{_PAPERS} SELECT * EXCLUDE (is_current) FROM all_authors"

EXPORTED_AUTHORS = f"""{_PAPERS}
SELECT nullif(paper_id, '') AS paper_id, author_pos, nullif(author_name, '') AS author_name,
       author_email, nullif(title, '') AS title, nullif(full_text, '') AS full_text,
       nullif(meta_sha1_hash, '') AS meta_sha1_hash, nullif(meta_filename, '') AS meta_filename,
       meta_ingested_at
FROM all_authors
"""

CURRENT_AUTHORS = f"{_PAPERS} SELECT * FROM authors"

EMAIL_LISTS = f"""{_PAPERS}
SELECT paper_id, list(author_email ORDER BY author_pos) AS emails, count(*)::INT AS n_emails
FROM authors WHERE author_email IS NOT NULL GROUP BY paper_id
"""

EMAIL_TOTALS = f"""{_PAPERS}
SELECT count(*) AS author_rows, count(author_email) AS email_pairs,
       count(DISTINCT paper_id) AS papers,
       count(DISTINCT paper_id) FILTER (author_email IS NOT NULL) AS papers_with_email,
       count(DISTINCT author_email) AS distinct_emails
FROM all_authors
"""

BIBLIOGRAPHY = f"""{_PAPERS}, listed AS (
    SELECT paper_id, try_cast(bib_entries AS JSON) AS entries,
           [r ->> '$' FOR r IN json_extract(body, '$[*].cite_spans[*].ref_id')
            IF json_type(r) = 'VARCHAR'] AS cited
    FROM papers WHERE json_type(try_cast(bib_entries AS JSON)) = 'OBJECT'
)
SELECT paper_id, entry.key AS ref_id, entry.value ->> '$.title' AS cited_title,
       entry.value ->> '$.venue' AS venue,
       CASE WHEN regexp_full_match(entry.value ->> '$.year', '[0-9]{{4}}')
            THEN (entry.value ->> '$.year')::INT END AS cited_year,
       lower(entry.value ->> '$.other_ids.DOI[0]') AS doi,
       len([r FOR r IN cited IF r = entry.key]) AS citations
FROM listed, json_each(entries) entry WHERE entry.type = 'OBJECT'
"""

PEOPLE = f"""{_PAPERS}, signed AS (
    SELECT paper_id, author_pos, row_number() OVER (ORDER BY paper_id, author_pos) AS node,
           nullif(regexp_replace(lower(author_name), {_TRIM_PATTERN}, '', 'g'), '') AS name,
           regexp_replace(lower(author_email), {_TRIM_PATTERN}, '', 'g') AS email
    FROM authors
), namesakes AS (
    SELECT a.node AS u, b.node AS v, a.paper_id AS paper_a, b.paper_id AS paper_b, a.name
    FROM signed a JOIN signed b ON a.name = b.name AND a.paper_id != b.paper_id
), edges AS (
    SELECT u, v FROM namesakes
    QUALIFY count(DISTINCT name) OVER (PARTITION BY paper_a, paper_b) > 1
    UNION
    SELECT a.node, b.node FROM signed a JOIN signed b USING (email) WHERE contains(email, '@')
), reach AS (
    SELECT node AS origin, node FROM signed WHERE node NOT IN (SELECT u FROM edges WHERE v < u)
    UNION
    SELECT origin, v FROM reach JOIN edges ON u = node
), placed AS (
    SELECT node, min(origin) AS person FROM reach GROUP BY node
)
SELECT own.paper_id, own.author_pos, head.paper_id AS person_paper_id,
       head.author_pos AS person_author_pos,
       count(DISTINCT own.paper_id) OVER (PARTITION BY person) AS person_papers
FROM placed JOIN signed own ON own.node = placed.node JOIN signed head ON head.node = person
"""

COUNTRY_MENTIONS = f"{_COUNTRIES} SELECT * FROM mentions"
EMAIL_COUNTRIES = f"{_COUNTRIES} SELECT * FROM emails"
COUNTRY_LINKS = f"{_COUNTRIES} SELECT * FROM links"

COUNTRY_SHARES = f"""{_COUNTRIES}
SELECT country_code, countries.country_name, count(paper_id) AS papers,
       count(mentioned_in) AS papers_mentioning,
       count(*) FILTER (email_authors > 0) AS papers_authored,
       count(paper_id) / (SELECT nullif(count(*), 0) FROM papers) AS share,
       rank() OVER (ORDER BY count(paper_id) DESC)::INT AS country_rank
FROM countries LEFT JOIN links USING (country_code) GROUP BY country_code, countries.country_name
"""

MONTHLY_COUNTRY_SHARES = f"""{_COUNTRIES}, released AS (
    SELECT paper_id, strftime(timezone('UTC', min(meta_ingested_at)), '%Y-%m') AS first_month
    FROM parsed_papers SEMI JOIN papers USING (paper_id) GROUP BY paper_id
), cells AS (
    SELECT *, unnest((SELECT list(country_code) FROM countries)) AS country_code FROM released
)
SELECT country_code, first_month, count(email_authors) AS papers,
       count(email_authors) / count(*) AS share,
       (sum(count(email_authors)) OVER (PARTITION BY country_code ORDER BY first_month))::BIGINT
           AS cumulative_papers
FROM cells LEFT JOIN links USING (paper_id, country_code) GROUP BY country_code, first_month
"""

COUNTRY_PAIRS = f"""{_COUNTRIES}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY country_code) AS total FROM authored
)
SELECT a.country_code AS country_a, b.country_code AS country_b, count(*) AS papers,
       count(*) / (a.total + b.total - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.paper_id = b.paper_id AND a.country_code < b.country_code
GROUP BY a.country_code, b.country_code, a.total, b.total
"""

TOP_INSTITUTIONS = f"""{_COUNTRIES}
SELECT country_code,
       row_number() OVER (
           PARTITION BY country_code ORDER BY count(DISTINCT paper_id) DESC, email_domain
       )::INT AS institution_rank,
       email_domain, count(DISTINCT paper_id) AS papers, count(*) AS author_rows
FROM emails WHERE country_code IS NOT NULL GROUP BY country_code, email_domain
QUALIFY institution_rank <= 10
"""

UNMAPPED_DOMAINS = f"""{_COUNTRIES}
SELECT email_domain, count(DISTINCT paper_id) AS papers,
       count(DISTINCT paper_id) FILTER (paper_id NOT IN (SELECT paper_id FROM authored))
           AS unplaced_papers
FROM emails WHERE country_code IS NULL AND email_domain IS NOT NULL GROUP BY email_domain
"""

CHARACTERISTIC_WORDS = f"""{_COUNTRIES}, vocabulary AS (
    SELECT DISTINCT paper_id, word FROM tokens
), counted AS (
    SELECT country_code, word, count(*) AS papers,
           (SELECT count(*) FROM vocabulary v WHERE v.word = vocabulary.word) AS all_papers
    FROM vocabulary JOIN links USING (paper_id) ANTI JOIN name_tokens USING (country_code, word)
    GROUP BY country_code, vocabulary.word HAVING count(*) >= 5
)
SELECT country_code, (row_number() OVER (
           PARTITION BY country_code ORDER BY papers / all_papers DESC, papers DESC, word
       ))::INT AS word_rank, word, papers, all_papers, papers / all_papers AS share
FROM counted QUALIFY word_rank <= 20
"""

STAGE_ACCOUNT = f"""{_PAPERS}
SELECT 'papers' AS family, 'parsed' AS stage, meta_sha1_hash AS unit, count(*) AS n_rows,
       coalesce(sum(length(body_text)), 0)::BIGINT AS control_total
FROM parsed_papers GROUP BY meta_sha1_hash
UNION ALL
SELECT 'papers', 'transformed', meta_sha1_hash, count(*), sum(length(full_text))::BIGINT
FROM all_authors GROUP BY meta_sha1_hash
"""

AFFILIATION_COUNTRIES = f"""{_COUNTRIES}, staff AS (
    SELECT paper_id, author_pos::INT AS author_pos, nullif(lower(regexp_replace(
               {_json_string_sql("author", "$.affiliation.institution")}, {_TRIM_PATTERN}, '', 'g'
           )), '') AS institution
    FROM papers, unnest(meta -> '$.authors[*]') WITH ORDINALITY listed(author, author_pos)
), votes AS (
    SELECT staff.*, country_code FROM staff LEFT JOIN emails USING (paper_id, author_pos)
), homes AS (
    SELECT institution, country_code AS home FROM votes WHERE country_code IS NOT NULL
    GROUP BY institution, country_code
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY institution)
)
SELECT paper_id, author_pos, institution, coalesce(votes.country_code, home) AS country_code,
       CASE WHEN votes.country_code IS NOT NULL THEN 'email'
            WHEN home IS NOT NULL THEN 'affiliation' END AS placed_by
FROM votes LEFT JOIN homes USING (institution)
"""
