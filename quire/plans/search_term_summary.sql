-- Per configured term: requests, ok responses, docs and distinct works.
WITH v0 AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS obj
  FROM search_responses
), v AS (
  SELECT *,
    CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
         WHEN NOT obj THEN 'malformed'
         WHEN coalesce(CASE WHEN obj THEN json_type(json_extract(body, '$.docs')) = 'ARRAY'
                       AND json_array_length(json_extract(body, '$.docs')) > 0 END, false) = false THEN 'no_docs'
         ELSE 'ok' END AS outcome
  FROM v0
), docs AS (
  SELECT response_id, term_id, requested_at,
         CAST(generate_subscripts(l, 1) AS INTEGER) AS pos, unnest(l) AS doc
  FROM (SELECT *, from_json(json_extract(body, '$.docs'), '[{"key":"VARCHAR","title":"VARCHAR","author_name":["VARCHAR"],"first_publish_year":"INTEGER","isbn":["VARCHAR"],"publisher":["VARCHAR"],"language":["VARCHAR"],"edition_count":"INTEGER"}]') AS l FROM v WHERE outcome = 'ok')
), kd AS (SELECT *, doc.key AS work_key FROM docs WHERE doc.key IS NOT NULL),
r AS (SELECT term_id, count(*) AS requests, count(*) FILTER (WHERE outcome = 'ok') AS ok,
             sum(CASE WHEN outcome = 'ok' THEN json_array_length(json_extract(body, '$.docs')) END) AS docs,
             min(requested_at) AS first_requested, max(requested_at) AS last_requested
      FROM v GROUP BY 1),
w AS (SELECT term_id, count(DISTINCT work_key) AS distinct_works FROM kd GROUP BY 1)
SELECT t.term_id, t.query, t.enabled, CAST(coalesce(requests, 0) AS BIGINT) AS requests,
       CAST(coalesce(ok, 0) AS BIGINT) AS ok, CAST(coalesce(docs, 0) AS BIGINT) AS docs,
       CAST(coalesce(distinct_works, 0) AS BIGINT) AS distinct_works, first_requested, last_requested
FROM search_terms t LEFT JOIN r USING (term_id) LEFT JOIN w USING (term_id)
