WITH bars AS (
  SELECT company, trade_date, close, volume FROM (
    SELECT p.company, b.trade_date,
           CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close, b.volume,
           row_number() OVER (PARTITION BY p.company, b.trade_date ORDER BY b.fetched_at DESC) AS rn
    FROM price_bars b JOIN publishers p ON p.ticker = b.ticker) WHERE rn = 1
), rng AS (
  SELECT company, min(trade_date) AS lo, max(trade_date) AS hi FROM bars GROUP BY company
), cal AS (
  SELECT company, CAST(d AS DATE) AS date
  FROM (SELECT company, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM rng)
  WHERE isodow(d) <= 5
), aligned AS (
  SELECT c.company, c.date,
         last_value(b.close IGNORE NULLS) OVER w AS close,
         last_value(b.volume IGNORE NULLS) OVER w AS volume,
         b.trade_date IS NULL AS is_filled
  FROM cal c LEFT JOIN bars b ON b.company = c.company AND b.trade_date = c.date
  WINDOW w AS (PARTITION BY c.company ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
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
), unpiv AS (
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
),
peak AS (SELECT company, date, max(value) AS trend_value FROM ingest WHERE category IN ('bug', 'sentiment_neg') GROUP BY 1, 2),
fb AS (
  SELECT a.company, a.date, 100 * v.negative_ratio AS neg0, CAST(p.trend_value AS DOUBLE) AS trend0
  FROM aligned a LEFT JOIN votes v USING (company, date) LEFT JOIN peak p USING (company, date)
), fbw AS (
  SELECT company, date, coalesce(last_value(neg0 IGNORE NULLS) OVER (PARTITION BY company ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(neg0 IGNORE NULLS) OVER (PARTITION BY company ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS negative_ratio, coalesce(last_value(trend0 IGNORE NULLS) OVER (PARTITION BY company ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(trend0 IGNORE NULLS) OVER (PARTITION BY company ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS trend_value FROM fb
), hist AS (
  SELECT negative_ratio AS x, trend_value AS y FROM crisis_history
  WHERE negative_ratio IS NOT NULL AND trend_value IS NOT NULL AND NOT isnan(negative_ratio) AND NOT isnan(trend_value)
), mom AS (
  SELECT count(*) AS n_rows, avg(x) AS mean_neg, stddev_pop(x) AS sdx, avg(y) AS mean_trend, stddev_pop(y) AS sdy, covar_pop(x, y) AS cov FROM hist
), fit0 AS (
  SELECT n_rows, mean_neg, CASE WHEN sdx = 0 THEN 1.0 ELSE sdx END AS sd_neg, mean_trend, CASE WHEN sdy = 0 THEN 1.0 ELSE sdy END AS sd_trend,
         CASE WHEN coalesce(cov, 0) >= 0 THEN 1 ELSE -1 END AS sign, sdx = 0 AS const_neg, sdy = 0 AS const_trend FROM mom
), fit AS (
  SELECT fit0.*, (SELECT min(CASE WHEN const_neg AND const_trend THEN (h.x - mean_neg) / sd_neg WHEN const_neg THEN (h.y - mean_trend) / sd_trend WHEN const_trend THEN (h.x - mean_neg) / sd_neg ELSE ((h.x - mean_neg) / sd_neg + sign * (h.y - mean_trend) / sd_trend) / sqrt(2) END) FROM hist h) AS min_index, (SELECT max(CASE WHEN const_neg AND const_trend THEN (h.x - mean_neg) / sd_neg WHEN const_neg THEN (h.y - mean_trend) / sd_trend WHEN const_trend THEN (h.x - mean_neg) / sd_neg ELSE ((h.x - mean_neg) / sd_neg + sign * (h.y - mean_trend) / sd_trend) / sqrt(2) END) FROM hist h) AS max_index FROM fit0
)
SELECT company, date, CASE WHEN const_neg AND const_trend THEN (negative_ratio - mean_neg) / sd_neg WHEN const_neg THEN (trend_value - mean_trend) / sd_trend WHEN const_trend THEN (negative_ratio - mean_neg) / sd_neg ELSE ((negative_ratio - mean_neg) / sd_neg + sign * (trend_value - mean_trend) / sd_trend) / sqrt(2) END AS crisis_index, 100 * ((CASE WHEN const_neg AND const_trend THEN (negative_ratio - mean_neg) / sd_neg WHEN const_neg THEN (trend_value - mean_trend) / sd_trend WHEN const_trend THEN (negative_ratio - mean_neg) / sd_neg ELSE ((negative_ratio - mean_neg) / sd_neg + sign * (trend_value - mean_trend) / sd_trend) / sqrt(2) END) - min_index) / CASE WHEN max_index - min_index = 0 THEN 1 ELSE max_index - min_index END AS crisis_index_scaled FROM fbw, fit
