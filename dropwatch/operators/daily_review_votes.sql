WITH pages AS (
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
)
SELECT company, date, total_votes, positive_votes, negative_votes, negative_ratio, positive_ratio FROM votes
