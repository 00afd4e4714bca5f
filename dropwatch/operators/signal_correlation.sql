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
), pages AS (
  SELECT *, http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
            AND coalesce(json_type(body, '$.reviews') = 'ARRAY', false) AS good
  FROM review_pages
), occ AS (
  SELECT fetch_id, company, language AS page_language, fetched_at, unnest(CAST(json_extract(body, '$.reviews[*]') AS JSON[])) AS r
  FROM pages WHERE good
), flat AS (
  SELECT fetch_id, company, page_language, TRY_CAST(r->>'recommendationid' AS BIGINT) AS recommendation_id,
         CAST(r->>'timestamp_created' AS BIGINT) AS timestamp_created, CAST(r->>'voted_up' AS BOOLEAN) AS voted_up,
         CAST(r->'author'->>'playtime_at_review' AS BIGINT) AS playtime_at_review, fetched_at, r
  FROM occ
), qual AS (
  SELECT * FROM flat WHERE page_language IN ('english', 'korean') AND playtime_at_review >= 60
), rzones AS (SELECT company, CASE WHEN regexp_replace(tz, '^\s+|\s+$', '', 'g') IS NULL OR regexp_replace(tz, '^\s+|\s+$', '', 'g') = '' THEN 'Asia/Seoul' ELSE regexp_replace(tz, '^\s+|\s+$', '', 'g') END AS zone FROM publishers), daily AS (
  SELECT q.company, CAST(timezone(coalesce(z.zone, 'Asia/Seoul'), to_timestamp(q.timestamp_created)) AS DATE) AS date, count(*) AS total_votes,
         count(*) FILTER (WHERE q.voted_up) AS positive_votes, count(*) FILTER (WHERE NOT q.voted_up) AS negative_votes
  FROM qual q LEFT JOIN rzones z USING (company) WHERE q.timestamp_created IS NOT NULL GROUP BY 1, 2
), votes AS (
  SELECT *, negative_votes / total_votes AS negative_ratio, positive_votes / total_votes AS positive_ratio FROM daily
),
peak AS (SELECT company, date, max(value) AS trend_value FROM ingest WHERE category IN ('bug', 'sentiment_neg') GROUP BY 1, 2),
j AS (SELECT v.company, 100 * v.negative_ratio AS x, CAST(p.trend_value AS DOUBLE) AS y FROM votes v JOIN peak p USING (company, date))
SELECT company, count(*) AS n_days,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM j GROUP BY company
