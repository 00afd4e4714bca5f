WITH unpiv AS (
  SELECT fetch_id, company, geo, fetched_at, date, is_partial, raw_keyword, CAST("values"[i] AS INTEGER) AS value
  FROM (SELECT *, unnest(keywords) AS raw_keyword, generate_subscripts(keywords, 1) AS i FROM interest_responses)
), latest AS (
  SELECT company, geo, raw_keyword, date, coalesce(value, 0) AS value, fetch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY company, geo, raw_keyword, date ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM unpiv)
  WHERE rn = 1
), ingest AS (
  SELECT l.company, l.geo, l.raw_keyword, l.date, l.value, regexp_extract(l.raw_keyword, '(\S+)\s*$', 1) AS term,
         coalesce(k.lang, '?') AS lang, coalesce(k.category, '?') AS category,
         coalesce(k.concept, regexp_extract(l.raw_keyword, '(\S+)\s*$', 1)) AS concept, l.fetch_id
  FROM latest l LEFT JOIN keyword_terms k ON k.term = regexp_extract(l.raw_keyword, '(\S+)\s*$', 1)
)
SELECT company, date, max(value) AS trend_value FROM ingest WHERE category IN ('bug', 'sentiment_neg') GROUP BY 1, 2
