WITH unpiv AS (
  SELECT fetch_id, company, geo, fetched_at, date, is_partial, raw_keyword, CAST("values"[i] AS INTEGER) AS value
  FROM (SELECT *, unnest(keywords) AS raw_keyword, generate_subscripts(keywords, 1) AS i FROM interest_responses)
), kw AS (SELECT DISTINCT raw_keyword, regexp_extract(raw_keyword, '(\S+)\s*$', 1) AS term FROM unpiv)
SELECT kw.raw_keyword, kw.term, coalesce(k.lang, '?') AS lang, coalesce(k.category, '?') AS category, coalesce(k.concept, kw.term) AS concept
FROM kw LEFT JOIN keyword_terms k ON k.term = kw.term
