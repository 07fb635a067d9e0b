-- The twenty publishers with most distinct works, ties kept.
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
p AS (SELECT DISTINCT work_key, publisher FROM (SELECT work_key, unnest(doc.publisher) AS publisher FROM kd) WHERE publisher IS NOT NULL),
c AS (SELECT publisher, count(*) AS works FROM p GROUP BY 1),
r AS (SELECT CAST(rank() OVER (ORDER BY works DESC) AS INTEGER) AS rank, publisher, CAST(works AS BIGINT) AS works FROM c)
SELECT * FROM r WHERE rank <= 20
