-- Mean price of the series in the same month of year, any year.
SELECT state, district, commodity, arrival_date,
  avg(modal_price) OVER (PARTITION BY state, district, commodity, month(arrival_date)) AS monthly_mean
FROM {{daily_mean_prices}}
