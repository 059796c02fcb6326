"""Plain SQL statements of the data-quality reports, for DuckDB cross-checks."""

LISTING_REPEATS_SQL = """
SELECT title, price, star_rating, availability, category, count(*) AS copies,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM listing_feed GROUP BY title, price, star_rating, availability, category HAVING count(*) > 1
"""

KB_DUPLICATE_TEXTS_SQL = r"""
WITH docs AS (
  SELECT regexp_replace(name, '\.txt$', '') AS doc_id, text FROM (
    SELECT regexp_extract(path, '([^/]*)$', 1) AS name, regexp_replace(content, '^\s+|\s+$', '', 'g') AS text
    FROM kb_files)
  WHERE regexp_full_match(name, 'doc_.*\.txt') AND length(text) > 0),
g AS (SELECT text, min(doc_id) AS first_doc_id, count(*) AS copies FROM docs GROUP BY text HAVING count(*) > 1)
SELECT d.doc_id, g.first_doc_id, CAST(g.copies AS BIGINT) AS copies FROM docs d JOIN g USING (text)
"""

REQUESTS_PER_SESSION_SQL = r"""
WITH per_request AS (
  SELECT session_id, request_id, count(*) AS deliveries,
         coalesce(CASE WHEN json_valid(regexp_replace(any_value(payload), '^\s+|\s+$', '', 'g'))
                       THEN json_type(regexp_replace(any_value(payload), '^\s+|\s+$', '', 'g')) = 'OBJECT'
                        AND json_type(regexp_replace(any_value(payload), '^\s+|\s+$', '', 'g'), '$.query') = 'VARCHAR'
                  END, false) AS valid
  FROM ask_requests GROUP BY session_id, request_id)
SELECT session_id, CAST(sum(deliveries) AS BIGINT) AS rows, count(*) AS requests,
       CAST(sum(deliveries - 1) AS BIGINT) AS redelivered, count(*) FILTER (WHERE NOT valid) AS invalid
FROM per_request GROUP BY session_id
"""
