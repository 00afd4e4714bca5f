WITH unpiv AS (
  SELECT fetch_id, company, geo, fetched_at, date, is_partial, raw_keyword, CAST("values"[i] AS INTEGER) AS value
  FROM (SELECT *, unnest(keywords) AS raw_keyword, generate_subscripts(keywords, 1) AS i FROM interest_responses)
)
SELECT * FROM unpiv
