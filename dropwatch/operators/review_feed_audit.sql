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
), ps AS (
  SELECT company, language, count(*) AS n_pages, count(*) FILTER (WHERE good) AS n_good,
         count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS n_failed_status,
         coalesce(bool_or(good AND json_array_length(body, '$.reviews') = 0), false) AS reached_end,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(DISTINCT request_cursor) AS n_distinct_cursors
  FROM pages GROUP BY 1, 2
), rs AS (SELECT company, page_language AS language, count(DISTINCT recommendation_id) AS n FROM flat GROUP BY 1, 2)
SELECT ps.company, ps.language, n_pages, n_good, n_pages - n_good AS n_failed, n_failed_status, reached_end,
       coalesce(rs.n, 0) AS n_distinct_reviews, first_fetched_at, last_fetched_at, n_distinct_cursors
FROM ps LEFT JOIN rs USING (company, language)
