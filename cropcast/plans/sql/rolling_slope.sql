-- Least-squares slope of price on position over the last 90 rows; NULL before 90 rows.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY state, district, commodity ORDER BY arrival_date) AS rn
  FROM {{daily_mean_prices}})
SELECT state, district, commodity, arrival_date,
  CASE WHEN count(*) OVER w = 90 THEN regr_slope(modal_price, rn) OVER w END AS trend_90d
FROM d
WINDOW w AS (PARTITION BY state, district, commodity ORDER BY arrival_date
             ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
