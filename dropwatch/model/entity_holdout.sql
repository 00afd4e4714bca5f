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
), hold AS (
  SELECT company, CAST(CAST(('0x' || substr(md5(company), 1, 8)) AS UBIGINT) % 5 AS INTEGER) AS bucket
  FROM (SELECT DISTINCT company FROM bars)
), holdout AS (
  SELECT company, bucket, CASE WHEN bucket = 0 THEN 'test' ELSE 'train' END AS role,
         CASE WHEN bucket <> 0 THEN bucket END AS fold FROM hold
)
SELECT * FROM holdout
