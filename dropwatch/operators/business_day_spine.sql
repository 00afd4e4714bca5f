SELECT company, CAST(d AS DATE) AS date
FROM (SELECT company, unnest(generate_series(DATE '2025-12-31' - 40, DATE '2025-12-31', INTERVAL 1 DAY)) AS d
      FROM publishers WHERE ticker IS NOT NULL)
WHERE isodow(d) <= 5
