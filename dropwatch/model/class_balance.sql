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
), rows AS (
  SELECT page_id, company, url, fetched_at, unnest(regexp_extract_all(
           regexp_extract(html, '(?is)<tbody\b[^>]*\bid\s*=\s*"js-builds"[^>]*>(.*?)</tbody>', 1),
           '(?is)<tr\b[^>]*>(.*?)</tr>', 1)) AS tr
  FROM patch_pages
), cells AS (
  SELECT page_id, company, url, fetched_at, regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS c
  FROM rows
), kept AS (
  SELECT *, c[4] AS tc, regexp_matches(c[4], '(?is)<a\b') AS has_a,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(c[4], '(?is)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS href
  FROM cells WHERE len(c) >= 7
), page_rows AS (
  SELECT page_id, company, fetched_at,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c[1], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS date_text,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c[2], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS day,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c[3], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS time_text,
         CASE WHEN has_a THEN regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(tc, '(?is)<a\b[^>]*>(.*?)</a>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') ELSE regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(tc, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') END AS title,
         CASE WHEN NOT has_a THEN ''
              WHEN href = '' THEN href
              WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN href
              WHEN starts_with(href, '//') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*:)', 1) || href
              WHEN starts_with(href, '/') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || href
              ELSE regexp_replace(url, '[^/]*$', '') || href END AS link,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c[7], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS build_text
  FROM kept
), lines AS (
  SELECT export_id, company, uploaded_at,
         unnest(string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')) AS line,
         generate_subscripts(string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), 1) AS line_no
  FROM patch_exports
), fields AS (
  SELECT export_id, company, uploaded_at, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM lines WHERE line_no > 1 AND line <> ''
), export_rows AS (
  SELECT export_id, company, uploaded_at,
         CASE WHEN f[1] IS NULL THEN NULL WHEN regexp_matches(f[1], '(?s)^".*"$') THEN replace(regexp_extract(f[1], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[1] = '' THEN NULL ELSE f[1] END AS date_text,
         CASE WHEN f[2] IS NULL THEN NULL WHEN regexp_matches(f[2], '(?s)^".*"$') THEN replace(regexp_extract(f[2], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[2] = '' THEN NULL ELSE f[2] END AS day,
         CASE WHEN f[3] IS NULL THEN NULL WHEN regexp_matches(f[3], '(?s)^".*"$') THEN replace(regexp_extract(f[3], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[3] = '' THEN NULL ELSE f[3] END AS time_text,
         CASE WHEN f[4] IS NULL THEN NULL WHEN regexp_matches(f[4], '(?s)^".*"$') THEN replace(regexp_extract(f[4], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[4] = '' THEN NULL ELSE f[4] END AS title,
         CASE WHEN f[6] IS NULL THEN NULL WHEN regexp_matches(f[6], '(?s)^".*"$') THEN replace(regexp_extract(f[6], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[6] = '' THEN NULL ELSE f[6] END AS link,
         CASE WHEN f[5] IS NULL THEN NULL WHEN regexp_matches(f[5], '(?s)^".*"$') THEN replace(regexp_extract(f[5], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[5] = '' THEN NULL ELSE f[5] END AS build_text
  FROM fields
), cand AS (
  SELECT company, build_text, date_text, day, time_text, title, link, fetched_at AS seen_at, page_id AS source_id, 1 AS from_page FROM page_rows
  UNION ALL
  SELECT company, build_text, date_text, day, time_text, title, link, uploaded_at, export_id, 0 FROM export_rows
), ranked AS (
  SELECT *, CAST(regexp_replace(build_text, '^\s+|\s+$', '', 'g') AS BIGINT) AS build_id,
         row_number() OVER (PARTITION BY company, CAST(regexp_replace(build_text, '^\s+|\s+$', '', 'g') AS BIGINT) ORDER BY seen_at DESC, source_id DESC, from_page DESC) AS rn
  FROM cand WHERE regexp_matches(regexp_replace(build_text, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
), parsed AS (
  SELECT company, build_id, date_text, day, time_text,
         CASE WHEN regexp_replace(title, '^\s+|\s+$', '', 'g') IN ('', 'N/A', 'None') THEN NULL ELSE regexp_replace(title, '^\s+|\s+$', '', 'g') END AS patch_title,
         CASE WHEN regexp_replace(link, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE link END AS patch_link,
         CAST(coalesce(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%Y/%m/%d'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d %B %Y'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d %b %Y'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%B %d, %Y'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%B %d %Y'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%b %d, %Y'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%b %d %Y')) AS DATE) AS patch_date
  FROM ranked WHERE rn = 1
), patches AS (
  SELECT *,
         CASE WHEN patch_date IS NULL OR regexp_replace(time_text, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE
           coalesce(try_strptime(strftime(patch_date, '%Y-%m-%d') || ' ' || regexp_replace(time_text, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(strftime(patch_date, '%Y-%m-%d') || ' ' || regexp_replace(time_text, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M')) END AS patch_ts,
         CAST(CASE WHEN patch_title IS NULL OR lower(patch_title) = 'no title' OR contains(lower(patch_title), 'hotfix') THEN 1 ELSE 0 END AS INTEGER) AS is_hotfix
  FROM parsed
), zones AS (
  SELECT company, CASE WHEN regexp_replace(tz, '^\s+|\s+$', '', 'g') IS NULL OR regexp_replace(tz, '^\s+|\s+$', '', 'g') = '' THEN 'Asia/Seoul' ELSE regexp_replace(tz, '^\s+|\s+$', '', 'g') END AS zone FROM publishers
), local AS (
  SELECT p.company, p.build_id, p.patch_date AS utc_date,
         CAST(timezone(coalesce(z.zone, 'Asia/Seoul'), p.patch_ts AT TIME ZONE 'UTC') AS DATE) AS local_date,
         coalesce(z.zone, 'Asia/Seoul') AS zone
  FROM patches p LEFT JOIN zones z USING (company) WHERE p.patch_ts IS NOT NULL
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
),
launch AS (SELECT company, CAST(coalesce(try_strptime(regexp_replace(launch_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace(launch_date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d'), try_strptime(regexp_replace(launch_date, '^\s+|\s+$', '', 'g'), '%B %d, %Y'), try_strptime(regexp_replace(launch_date, '^\s+|\s+$', '', 'g'), '%d %b %Y'), try_strptime(regexp_replace(launch_date, '^\s+|\s+$', '', 'g'), '%d %B %Y')) AS DATE) AS launch_day FROM publishers),
wins AS (
  SELECT DISTINCT company, CAST(d AS DATE) AS date FROM (
    SELECT company, unnest(generate_series(launch_day, launch_day + 3, INTERVAL 1 DAY)) AS d FROM launch WHERE launch_day IS NOT NULL
    UNION ALL
    SELECT company, unnest(generate_series(local_date - 3, local_date + 3, INTERVAL 1 DAY)) FROM local)
), wv AS (SELECT v.* FROM votes v SEMI JOIN wins w ON w.company = v.company AND w.date = v.date),
peak AS (SELECT company, date, max(value) AS trend_value FROM ingest WHERE category IN ('bug', 'sentiment_neg') GROUP BY 1, 2),
hot AS (SELECT company, patch_date AS date, sum(is_hotfix) AS hotfix_count FROM patches WHERE patch_date IS NOT NULL GROUP BY 1, 2),
px AS (
  SELECT company, date, close, volume,
         (close / nullif(lag(close) OVER (PARTITION BY company ORDER BY date), 0) - 1) * 100 AS r,
         min(close) OVER nxt AS mn, count(close) OVER nxt AS nn, count(*) OVER nxt AS np
  FROM aligned WINDOW nxt AS (PARTITION BY company ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
), px2 AS (
  SELECT *, CASE WHEN count(r) OVER w7 = 7 THEN stddev_samp(r) OVER w7 END AS vol,
         CAST(CASE WHEN np = 3 AND nn = 3 AND close IS NOT NULL AND close <> 0 THEN CASE WHEN mn <= 0.98 * close THEN 1 ELSE 0 END END AS INTEGER) AS label
  FROM px WINDOW w7 AS (PARTITION BY company ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), j AS (
  SELECT x.company, x.date, coalesce(x.close, 0) AS close, coalesce(x.volume, 0) AS volume, coalesce(x.r, 0) AS daily_return,
         coalesce(x.vol, 0) AS volatility_7d, 100 * v.negative_ratio AS neg0, CAST(p.trend_value AS DOUBLE) AS trend0,
         CAST(coalesce(h.hotfix_count, 0) AS BIGINT) AS hotfix_count, x.label
  FROM px2 x LEFT JOIN wv v USING (company, date) LEFT JOIN peak p USING (company, date) LEFT JOIN hot h USING (company, date)
), f AS (
  SELECT *, coalesce(last_value(neg0 IGNORE NULLS) OVER (PARTITION BY company ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS negative_ratio, coalesce(last_value(trend0 IGNORE NULLS) OVER (PARTITION BY company ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS trend_value FROM j
), master AS (
  SELECT f.company, f.date, close, volume, daily_return, volatility_7d, negative_ratio, trend_value, hotfix_count,
         CASE WHEN const_neg AND const_trend THEN (negative_ratio - mean_neg) / sd_neg WHEN const_neg THEN (trend_value - mean_trend) / sd_trend WHEN const_trend THEN (negative_ratio - mean_neg) / sd_neg ELSE ((negative_ratio - mean_neg) / sd_neg + sign * (trend_value - mean_trend) / sd_trend) / sqrt(2) END AS crisis_index, 100 * ((CASE WHEN const_neg AND const_trend THEN (negative_ratio - mean_neg) / sd_neg WHEN const_neg THEN (trend_value - mean_trend) / sd_trend WHEN const_trend THEN (negative_ratio - mean_neg) / sd_neg ELSE ((negative_ratio - mean_neg) / sd_neg + sign * (trend_value - mean_trend) / sd_trend) / sqrt(2) END) - min_index) / CASE WHEN max_index - min_index = 0 THEN 1 ELSE max_index - min_index END AS crisis_index_scaled, pb.market_cap, label
  FROM f CROSS JOIN fit LEFT JOIN publishers pb ON pb.company = f.company
), hold AS (
  SELECT company, CAST(CAST(('0x' || substr(md5(company), 1, 8)) AS UBIGINT) % 5 AS INTEGER) AS bucket
  FROM (SELECT DISTINCT company FROM bars)
), holdout AS (
  SELECT company, bucket, CASE WHEN bucket = 0 THEN 'test' ELSE 'train' END AS role,
         CASE WHEN bucket <> 0 THEN bucket END AS fold FROM hold
), train_rows AS (
  SELECT least(greatest(m.crisis_index_scaled / 100, 0), 1) AS s, m.label FROM master m JOIN holdout h USING (company)
  WHERE h.role = 'train' AND m.label IS NOT NULL
), c AS (SELECT CAST(label AS INTEGER) AS label, count(*) AS n_rows FROM train_rows GROUP BY 1)
SELECT label, n_rows, (SELECT sum(n_rows) FROM c) / (2 * n_rows) AS weight FROM c
