WITH listed AS (
  SELECT p.company, b.trade_date, CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close
  FROM price_bars b JOIN publishers p USING (ticker)
  QUALIFY row_number() OVER (PARTITION BY p.company, b.trade_date ORDER BY b.fetched_at DESC) = 1
), spine AS (
  SELECT company, CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM listed GROUP BY company
), closes AS (
  SELECT s.company, s.date,
         last_value(l.close IGNORE NULLS) OVER (PARTITION BY s.company ORDER BY s.date) AS close
  FROM spine s LEFT JOIN listed l ON l.company = s.company AND l.trade_date = s.date
  WHERE isodow(s.date) < 6
), highs AS (
  SELECT *, max(close) OVER (PARTITION BY company ORDER BY date) AS high FROM closes WHERE close > 0
), falls AS (
  SELECT *, (close / high - 1) * 100 AS drawdown FROM highs
), worst AS (
  SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY company ORDER BY drawdown, date) = 1
)
SELECT w.company, w.drawdown AS max_drawdown_pct,
       CASE WHEN w.drawdown < 0 THEN (SELECT min(date) FROM highs h WHERE h.company = w.company AND h.close = w.high) END AS peak_date,
       CASE WHEN w.drawdown < 0 THEN w.high END AS peak_close,
       CASE WHEN w.drawdown < 0 THEN w.date END AS trough_date,
       CASE WHEN w.drawdown < 0 THEN w.close END AS trough_close,
       CASE WHEN w.drawdown < 0 THEN (SELECT min(date) FROM highs h
         WHERE h.company = w.company AND h.date > w.date AND h.close >= w.high) END AS recovery_date,
       (SELECT arg_max(drawdown, date) FROM falls f WHERE f.company = w.company) AS current_drawdown_pct
FROM worst w
