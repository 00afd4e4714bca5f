WITH req_terms AS (
  SELECT * FROM (VALUES ('en', '', 'crash'), ('en', '', 'bug'), ('en', '', 'optimization'), ('en', '', 'patch'),
                        ('ko', 'KR', '최적화'), ('ko', 'KR', '버그'), ('ko', 'KR', '패치'), ('ko', 'KR', '업데이트')) t(lang, geo, term)
), expanded AS (
  SELECT p.company, b.brand || ' ' || t.term AS raw_keyword, t.term, t.lang, t.geo
  FROM publishers p, req_terms t,
       LATERAL (SELECT CASE WHEN t.lang = 'en' THEN regexp_replace(p.en_brand, '^\s+|\s+$', '', 'g') ELSE regexp_replace(p.ko_brand, '^\s+|\s+$', '', 'g') END AS brand) b
  WHERE b.brand IS NOT NULL AND b.brand <> ''
)
SELECT * FROM expanded
