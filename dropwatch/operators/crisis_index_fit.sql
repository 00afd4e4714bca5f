WITH hist AS (
  SELECT negative_ratio AS x, trend_value AS y FROM crisis_history
  WHERE negative_ratio IS NOT NULL AND trend_value IS NOT NULL AND NOT isnan(negative_ratio) AND NOT isnan(trend_value)
), mom AS (
  SELECT count(*) AS n_rows, avg(x) AS mean_neg, stddev_pop(x) AS sdx, avg(y) AS mean_trend, stddev_pop(y) AS sdy, covar_pop(x, y) AS cov FROM hist
), fit0 AS (
  SELECT n_rows, mean_neg, CASE WHEN sdx = 0 THEN 1.0 ELSE sdx END AS sd_neg, mean_trend, CASE WHEN sdy = 0 THEN 1.0 ELSE sdy END AS sd_trend,
         CASE WHEN coalesce(cov, 0) >= 0 THEN 1 ELSE -1 END AS sign, sdx = 0 AS const_neg, sdy = 0 AS const_trend FROM mom
), fit AS (
  SELECT fit0.*, (SELECT min(CASE WHEN const_neg AND const_trend THEN (h.x - mean_neg) / sd_neg WHEN const_neg THEN (h.y - mean_trend) / sd_trend WHEN const_trend THEN (h.x - mean_neg) / sd_neg ELSE ((h.x - mean_neg) / sd_neg + sign * (h.y - mean_trend) / sd_trend) / sqrt(2) END) FROM hist h) AS min_index, (SELECT max(CASE WHEN const_neg AND const_trend THEN (h.x - mean_neg) / sd_neg WHEN const_neg THEN (h.y - mean_trend) / sd_trend WHEN const_trend THEN (h.x - mean_neg) / sd_neg ELSE ((h.x - mean_neg) / sd_neg + sign * (h.y - mean_trend) / sd_trend) / sqrt(2) END) FROM hist h) AS max_index FROM fit0
)
SELECT n_rows, mean_neg, sd_neg, mean_trend, sd_trend, sign, min_index, max_index FROM fit
