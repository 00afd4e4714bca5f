SELECT company, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at, count(*) AS n_fetches FROM patch_pages GROUP BY company
