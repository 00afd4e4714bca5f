WITH unpiv AS (
  SELECT fetch_id, company, geo, fetched_at, date, is_partial, raw_keyword, CAST("values"[i] AS INTEGER) AS value
  FROM (SELECT *, unnest(keywords) AS raw_keyword, generate_subscripts(keywords, 1) AS i FROM interest_responses)
), cells0 AS (
  SELECT fetch_id, company, geo, fetched_at, date, is_partial, raw_keyword, value FROM unpiv WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fetch_id, date, raw_keyword ORDER BY fetched_at) = 1
), cells AS (
  SELECT c.*, regexp_extract(c.raw_keyword, '(\S+)\s*$', 1) AS term, coalesce(k.lang, '?') AS lang,
         coalesce(k.category, '?') AS category, coalesce(k.concept, regexp_extract(c.raw_keyword, '(\S+)\s*$', 1)) AS concept
  FROM cells0 c LEFT JOIN keyword_terms k ON k.term = regexp_extract(c.raw_keyword, '(\S+)\s*$', 1)
), reqs AS (
  SELECT company, geo, fetch_id, min(date) AS first_day, max(fetched_at) AS fetched_at,
         coalesce(min(category) FILTER (WHERE category <> '?'), '?') AS family
  FROM cells GROUP BY 1, 2, 3
), chained AS (
  SELECT *, lag(fetch_id) OVER (PARTITION BY company, geo, family ORDER BY first_day, fetched_at, fetch_id) AS prev_id FROM reqs
), overlap AS (
  SELECT r.fetch_id, sum(c.value) AS cur_sum, sum(p.value) AS prev_sum
  FROM chained r JOIN cells c ON c.fetch_id = r.fetch_id
  JOIN cells p ON p.fetch_id = r.prev_id AND p.company = c.company AND p.geo = c.geo AND p.date = c.date AND p.raw_keyword = c.raw_keyword
  WHERE NOT c.is_partial AND NOT p.is_partial
  GROUP BY 1
), factors AS (
  SELECT r.*, CASE WHEN o.cur_sum > 0 AND o.prev_sum > 0 THEN o.prev_sum / o.cur_sum END AS factor
  FROM chained r LEFT JOIN overlap o USING (fetch_id)
), segments AS (
  SELECT *, count(*) FILTER (WHERE factor IS NULL) OVER (
           PARTITION BY company, geo, family ORDER BY first_day, fetched_at, fetch_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment FROM factors
), scales AS (
  SELECT fetch_id, family, segment, exp(sum(coalesce(ln(factor), 0)) OVER (
           PARTITION BY company, geo, family, segment ORDER BY first_day, fetched_at, fetch_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS scale FROM segments
), series AS (
  SELECT c.company, c.geo, s.family, s.segment, c.raw_keyword, c.date, avg(c.value * s.scale) AS level, count(*) AS n_requests,
         any_value(c.term) AS term, any_value(c.lang) AS lang, any_value(c.category) AS category, any_value(c.concept) AS concept
  FROM cells c JOIN scales s USING (fetch_id) GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT company, geo, raw_keyword, date, segment,
       CASE WHEN max(level) OVER (PARTITION BY company, geo, family, segment) > 0
            THEN level * 100 / max(level) OVER (PARTITION BY company, geo, family, segment) ELSE 0 END AS value,
       n_requests, family, term, lang, category, concept
FROM series
