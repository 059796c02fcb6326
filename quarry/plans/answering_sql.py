"""Plain SQL statements of what the answering jobs return, for cross-checking
with DuckDB over tables named ``ask_requests``, ``model_replies``,
``kb_files`` and ``kb_vectors``."""

REQUESTS_CTE = r"""
WITH dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM ask_requests) WHERE rn = 1),
req AS (
  SELECT request_id, received_at, session_id, payload, query_embedding,
         regexp_replace(payload, '^\s+|\s+$', '', 'g') AS p
  FROM dedup),
checked AS (
  SELECT request_id, received_at, session_id, payload, query_embedding,
         coalesce(CASE WHEN json_valid(p) THEN json_type(p) = 'OBJECT' AND json_type(p, '$.query') = 'VARCHAR' END, false) AS valid,
         p
  FROM req),
requests AS (
  SELECT request_id, received_at, session_id, valid,
         CASE WHEN valid THEN p ->> '$.query' END AS query, query_embedding
  FROM checked),
valid_requests AS (SELECT * FROM requests WHERE valid),
intents AS (
  SELECT request_id, query, query_embedding,
         CASE WHEN lower(query) LIKE '%delivery%' OR lower(query) LIKE '%return%' OR lower(query) LIKE '%refund%'
                OR lower(query) LIKE '%membership%' OR lower(query) LIKE '%tracking%' OR lower(query) LIKE '%cancel%'
                OR lower(query) LIKE '%gift card%' OR lower(query) LIKE '%support hours%'
              THEN 'policy_question' ELSE 'general_question' END AS intent
  FROM valid_requests),
docs AS (
  SELECT regexp_replace(name, '\.txt$', '') AS doc_id, text, name AS source FROM (
    SELECT regexp_extract(path, '([^/]*)$', 1) AS name, regexp_replace(content, '^\s+|\s+$', '', 'g') AS text
    FROM kb_files)
  WHERE regexp_full_match(name, 'doc_.*\.txt') AND length(text) > 0),
idx AS (
  SELECT d.doc_id, d.text AS document, d.source, v.embedding,
         sqrt(list_sum(list_transform(v.embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
  FROM docs d JOIN kb_vectors v ON d.doc_id = v.doc_id),
pairs AS (
  SELECT r.request_id, i.doc_id,
         list_sum(list_transform(list_zip(r.query_embedding, i.embedding), lambda z: CAST(z[1] AS DOUBLE) * CAST(z[2] AS DOUBLE)))
           / (sqrt(list_sum(list_transform(r.query_embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) * i.norm) AS similarity
  FROM valid_requests r CROSS JOIN idx i WHERE r.query_embedding IS NOT NULL),
hits AS (
  SELECT * FROM (
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, doc_id) AS INTEGER) AS rank,
           doc_id, similarity FROM pairs)
  WHERE rank <= 3),
policy_hits AS (SELECT h.* FROM hits h JOIN intents USING (request_id) WHERE intent = 'policy_question'),
extractive AS (
  SELECT request_id,
         'Based on the retrieved context: ' || substring(max(CASE WHEN rank = 1 THEN i.document END), 1, 200) AS answer,
         list(h.doc_id ORDER BY rank) AS sources, 1.0 AS confidence,
         max(CASE WHEN rank = 1 THEN similarity END) AS top_similarity
  FROM policy_hits h JOIN idx i USING (doc_id) GROUP BY request_id),
replies AS (
  SELECT request_id, attempt, regexp_replace(reply, '^\s+|\s+$', '', 'g') AS r
  FROM model_replies WHERE stage = 'answer'),
judged AS (
  SELECT request_id, attempt,
         coalesce(CASE WHEN json_valid(r) AND json_type(r) = 'OBJECT' THEN json_type(r, '$.answer') = 'VARCHAR'
           AND json_type(r, '$.sources') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(CAST(json_extract(r, '$.sources[*]') AS JSON[]), lambda x: json_type(x) = 'VARCHAR')), true)
           AND json_type(r, '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND TRY_CAST(r ->> '$.confidence' AS DOUBLE) BETWEEN 0 AND 1 END, false) AS valid,
         r
  FROM replies),
judged_fields AS (
  SELECT request_id, attempt, valid,
         CASE WHEN valid THEN r ->> '$.answer' END AS answer,
         CASE WHEN valid THEN CAST(json_extract_string(r, '$.sources[*]') AS VARCHAR[]) END AS sources,
         CASE WHEN valid THEN CAST(r ->> '$.confidence' AS DOUBLE) END AS confidence
  FROM judged),
first_valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt) AS k
    FROM judged_fields WHERE valid AND attempt <= 3) WHERE k = 1),
generated AS (
  SELECT v.request_id, CAST(f.attempt AS INTEGER) AS valid_attempt,
         coalesce(f.answer, 'Sorry, I could not produce a valid answer.') AS answer,
         coalesce(f.sources, CAST([] AS VARCHAR[])) AS sources, coalesce(f.confidence, 0.0) AS confidence
  FROM valid_requests v LEFT JOIN first_valid f USING (request_id)),
model_intents AS (
  SELECT v.request_id,
         CASE WHEN coalesce(contains(lower(m.reply), 'policy_question'), false) THEN 'policy_question'
              ELSE 'general_question' END AS intent
  FROM valid_requests v LEFT JOIN (
    SELECT DISTINCT request_id, reply FROM model_replies WHERE stage = 'intent' AND attempt = 1) m USING (request_id))
"""

REQUEST_VALIDATION_SQL = REQUESTS_CTE + "SELECT request_id, received_at, session_id, valid, query FROM requests"

KEYWORD_INTENT_SQL = REQUESTS_CTE + "SELECT request_id, intent FROM intents"

MODEL_INTENT_SQL = REQUESTS_CTE + "SELECT request_id, intent FROM model_intents"

ROUTE_QUESTIONS_SQL = REQUESTS_CTE + """
SELECT request_id, intent, CASE WHEN intent = 'policy_question' THEN 'retrieve' ELSE 'direct' END AS route FROM intents
"""

KB_CORPUS_SCAN_SQL = REQUESTS_CTE + "SELECT doc_id, text, source FROM docs"

KB_INDEX_BUILD_SQL = REQUESTS_CTE + "SELECT doc_id, document, source, embedding, norm FROM idx"

COSINE_TOP3_RETRIEVAL_SQL = REQUESTS_CTE + "SELECT request_id, rank, doc_id, similarity FROM hits"

CONTEXT_BLOCK_SQL = REQUESTS_CTE + """
SELECT request_id, string_agg('[' || h.doc_id || '] "' || i.document || '"', chr(10) ORDER BY rank) AS context,
       CAST(count(*) AS INTEGER) AS hits
FROM policy_hits h JOIN idx i USING (doc_id) GROUP BY request_id
"""

REPLY_JSON_VALIDATION_SQL = REQUESTS_CTE + """
SELECT request_id, attempt, valid, answer, sources, confidence FROM judged_fields
"""

VALIDATED_GENERATION_SQL = REQUESTS_CTE + """
SELECT request_id, valid_attempt, answer, sources, confidence FROM generated
"""

EXTRACTIVE_ANSWER_SQL = REQUESTS_CTE + """
SELECT request_id, answer, sources, confidence, top_similarity FROM extractive
"""

ANSWER_QUESTIONS_OFFLINE_SQL = REQUESTS_CTE + """
SELECT i.request_id, i.intent,
       coalesce(e.answer, 'I can only answer questions about our store policies right now.') AS answer,
       coalesce(e.sources, CAST([] AS VARCHAR[])) AS sources, 1.0 AS confidence
FROM intents i LEFT JOIN extractive e USING (request_id)
"""

ANSWER_QUESTIONS_MODEL_SQL = REQUESTS_CTE + """
SELECT m.request_id, m.intent, g.answer, g.sources, g.confidence
FROM model_intents m JOIN generated g USING (request_id)
"""

STREAM_ANSWER_QUESTIONS_SQL = ANSWER_QUESTIONS_OFFLINE_SQL

LEXICAL_TOP3_RETRIEVAL_SQL = REQUESTS_CTE + r"""
, qt AS (
  SELECT request_id, t AS term, count(*) AS c
  FROM (SELECT request_id, unnest(regexp_extract_all(lower(query), '[\p{L}\p{Nd}]+')) AS t FROM valid_requests)
  GROUP BY ALL),
dt AS (
  SELECT doc_id, t AS term, count(*) AS c
  FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS t FROM docs)
  GROUP BY ALL),
qn AS (SELECT request_id, sqrt(sum(c * c)) AS n FROM qt GROUP BY ALL),
dn AS (SELECT doc_id, sqrt(sum(c * c)) AS n FROM dt GROUP BY ALL),
dots AS (SELECT qt.request_id, dt.doc_id, sum(qt.c * dt.c) AS dot FROM qt JOIN dt USING (term) GROUP BY ALL),
lex AS (
  SELECT v.request_id, d.doc_id, coalesce(dots.dot / (qn.n * dn.n), 0.0) AS similarity
  FROM valid_requests v CROSS JOIN docs d
  LEFT JOIN dots ON dots.request_id = v.request_id AND dots.doc_id = d.doc_id
  LEFT JOIN qn ON qn.request_id = v.request_id
  LEFT JOIN dn ON dn.doc_id = d.doc_id)
SELECT request_id, CAST(rank AS INTEGER) AS rank, doc_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, doc_id) AS rank FROM lex)
WHERE rank <= 3
"""
