-- Trailing 7, 14, 30 and 90-row means; the 90-row mean needs 7 rows.
SELECT state, district, commodity, arrival_date,
  avg(modal_price) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll7_mean,
  avg(modal_price) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS roll14_mean,
  avg(modal_price) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS roll30_mean,
  CASE WHEN count(*) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) >= 7
       THEN avg(modal_price) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) END AS roll90_mean
FROM {{daily_mean_prices}}
WINDOW w AS (PARTITION BY state, district, commodity ORDER BY arrival_date)
