-- New, dropped and moved works between consecutive ok responses of a term.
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
seq AS (SELECT term_id, response_id, lag(response_id) OVER (PARTITION BY term_id ORDER BY requested_at, response_id) AS previous_id
        FROM v WHERE outcome = 'ok'),
rk AS (SELECT response_id, work_key, CAST(min(pos) AS INTEGER) AS rank FROM kd GROUP BY 1, 2),
n AS (SELECT s.term_id, s.response_id, rk.work_key, rk.rank FROM seq s JOIN rk USING (response_id) WHERE s.previous_id IS NOT NULL),
o AS (SELECT s.term_id, s.response_id, rk.work_key, rk.rank AS previous_rank FROM seq s JOIN rk ON rk.response_id = s.previous_id),
j AS (SELECT coalesce(n.term_id, o.term_id) AS term_id, coalesce(n.response_id, o.response_id) AS response_id,
             coalesce(n.work_key, o.work_key) AS work_key, n.rank, o.previous_rank
      FROM n FULL OUTER JOIN o ON n.response_id = o.response_id AND n.work_key = o.work_key)
SELECT * FROM j WHERE rank IS NULL OR previous_rank IS NULL OR rank <> previous_rank
