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
), per AS (SELECT company, recommendation_id, count(*) AS n FROM flat GROUP BY 1, 2),
rs AS (SELECT company, sum(n) AS n_occurrences, count(recommendation_id) AS n_reviews,
              count(*) FILTER (WHERE recommendation_id IS NOT NULL AND n > 1) AS n_repeated FROM per GROUP BY 1),
rt AS (SELECT company, sum(n - 1) AS n_retried_pages FROM (
         SELECT company, language, request_cursor, body, count(*) AS n FROM pages WHERE good GROUP BY 1, 2, 3, 4) GROUP BY 1),
bp AS (SELECT company, count(*) FILTER (WHERE NOT good) AS n_bad_pages FROM pages GROUP BY 1),
c AS (SELECT DISTINCT company FROM pages WHERE good)
SELECT c.company, coalesce(n_occurrences, 0)::BIGINT AS n_occurrences, coalesce(n_reviews, 0) AS n_reviews,
       coalesce(n_repeated, 0) AS n_repeated, coalesce(n_retried_pages, 0)::BIGINT AS n_retried_pages, coalesce(n_bad_pages, 0) AS n_bad_pages
FROM c LEFT JOIN rs USING (company) LEFT JOIN rt USING (company) LEFT JOIN bp USING (company)
