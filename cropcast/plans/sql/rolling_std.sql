-- Trailing 7 and 30-row sample standard deviations; 0 on a one-row frame.
SELECT state, district, commodity, arrival_date,
  coalesce(stddev_samp(modal_price) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS roll7_std,
  coalesce(stddev_samp(modal_price) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS roll30_std
FROM {{daily_mean_prices}}
WINDOW w AS (PARTITION BY state, district, commodity ORDER BY arrival_date)
