-- Per-ticker quality of the raw bars.
WITH t AS (
  SELECT ticker, count(*) AS n_rows, count(DISTINCT trade_date) AS n_days,
         min(trade_date) AS first_date, max(trade_date) AS last_date,
         count(DISTINCT trade_date) FILTER (WHERE isodow(trade_date) >= 6) AS n_weekend_days,
         count(DISTINCT trade_date) FILTER (WHERE isodow(trade_date) <= 5) AS n_weekday_bars,
         count(*) FILTER (WHERE close IS NULL OR isnan(close) OR close = 0) AS n_bad_close,
         count(*) FILTER (WHERE volume IS NULL) AS n_null_volume
  FROM price_bars GROUP BY ticker
), wd AS (
  SELECT ticker, count(*) AS n_weekdays
  FROM (SELECT ticker, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS d FROM t)
  WHERE isodow(d) <= 5 GROUP BY ticker
)
SELECT t.ticker, p.company, t.n_rows, t.n_days, t.n_rows - t.n_days AS n_repeated, t.first_date, t.last_date,
       t.n_weekend_days, coalesce(wd.n_weekdays, 0) - t.n_weekday_bars AS n_missing_weekdays,
       t.n_bad_close, t.n_null_volume
FROM t LEFT JOIN wd USING (ticker) LEFT JOIN publishers p ON p.ticker = t.ticker
