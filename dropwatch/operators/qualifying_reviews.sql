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
)
SELECT fetch_id, company, page_language, recommendation_id, timestamp_created, voted_up, playtime_at_review FROM qual
