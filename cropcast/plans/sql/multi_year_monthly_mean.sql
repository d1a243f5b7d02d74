-- Per series and month, the mean of the yearly monthly means.
SELECT state, district, commodity, CAST(month AS INTEGER) AS month,
       avg(ym) AS multi_year_mean, count(*) AS n_years
FROM (SELECT state, district, commodity, year(arrival_date) AS year, month(arrival_date) AS month,
             avg(modal_price) AS ym
      FROM {{daily_mean_prices}} GROUP BY ALL)
GROUP BY state, district, commodity, month
