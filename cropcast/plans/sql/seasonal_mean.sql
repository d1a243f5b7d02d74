-- Mean price of the series on the same ordinal day of year, any year.
SELECT state, district, commodity, arrival_date,
  avg(modal_price) OVER (PARTITION BY state, district, commodity, dayofyear(arrival_date)) AS seasonal_mean
FROM {{daily_mean_prices}}
