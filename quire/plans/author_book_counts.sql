-- Distinct works and their editions per exact author text.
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
e AS (SELECT work_key, coalesce(max(doc.edition_count), 0) AS editions FROM kd GROUP BY 1),
a AS (SELECT DISTINCT work_key, author FROM (SELECT work_key, unnest(doc.author_name) AS author FROM kd) WHERE author IS NOT NULL)
SELECT author, CAST(count(*) AS BIGINT) AS works, CAST(sum(editions) AS BIGINT) AS editions
FROM a JOIN e USING (work_key) GROUP BY 1
