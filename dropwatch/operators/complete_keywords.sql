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
), req_terms AS (
  SELECT * FROM (VALUES ('en', '', 'crash'), ('en', '', 'bug'), ('en', '', 'optimization'), ('en', '', 'patch'),
                        ('ko', 'KR', '최적화'), ('ko', 'KR', '버그'), ('ko', 'KR', '패치'), ('ko', 'KR', '업데이트')) t(lang, geo, term)
), expanded AS (
  SELECT p.company, b.brand || ' ' || t.term AS raw_keyword, t.term, t.lang, t.geo
  FROM publishers p, req_terms t,
       LATERAL (SELECT CASE WHEN t.lang = 'en' THEN regexp_replace(p.en_brand, '^\s+|\s+$', '', 'g') ELSE regexp_replace(p.ko_brand, '^\s+|\s+$', '', 'g') END AS brand) b
  WHERE b.brand IS NOT NULL AND b.brand <> ''
), days AS (SELECT DISTINCT company, date FROM ingest)
SELECT d.company, d.date, e.raw_keyword, e.geo, coalesce(i.value, 0) AS value
FROM days d JOIN expanded e USING (company)
LEFT JOIN ingest i ON i.company = d.company AND i.geo = e.geo AND i.raw_keyword = e.raw_keyword AND i.date = d.date
