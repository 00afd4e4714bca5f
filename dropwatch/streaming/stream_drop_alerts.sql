WITH bars AS (
  SELECT company, trade_date, close FROM (
    SELECT p.company, b.trade_date, CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
           row_number() OVER (PARTITION BY p.company, b.trade_date ORDER BY b.fetched_at DESC) AS rn
    FROM price_bars b JOIN publishers p ON p.ticker = b.ticker) WHERE rn = 1
), v AS (
  SELECT company, trade_date, close, lag(trade_date) OVER w AS prev_date, lag(close) OVER w AS prev_close
  FROM bars WHERE isodow(trade_date) <= 5 AND close IS NOT NULL AND close > 0
  WINDOW w AS (PARTITION BY company ORDER BY trade_date)
)
SELECT company, trade_date, prev_date, prev_close, close, (close / prev_close - 1) * 100 AS return_pct
FROM v WHERE prev_date IS NOT NULL AND close <= 0.98 * prev_close
