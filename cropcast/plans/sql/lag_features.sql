-- Prices 1, 7, 14, 30, 90 and 365 observations back in each daily series.
SELECT state, district, commodity, arrival_date,
  lag(modal_price, 1) OVER w AS lag1, lag(modal_price, 7) OVER w AS lag7,
  lag(modal_price, 14) OVER w AS lag14, lag(modal_price, 30) OVER w AS lag30,
  lag(modal_price, 90) OVER w AS lag90, lag(modal_price, 365) OVER w AS lag365
FROM {{daily_mean_prices}}
WINDOW w AS (PARTITION BY state, district, commodity ORDER BY arrival_date)
