-- Calendar features of every daily series row; week of year is dayofyear // 7 + 1.
SELECT state, district, commodity, arrival_date,
       CAST(day(arrival_date) AS INTEGER) AS day, CAST(month(arrival_date) AS INTEGER) AS month,
       CAST(year(arrival_date) AS INTEGER) AS year, CAST(dayofyear(arrival_date) AS INTEGER) AS dayofyear,
       CAST(dayofyear(arrival_date) // 7 + 1 AS INTEGER) AS weekofyear,
       CAST(quarter(arrival_date) AS INTEGER) AS quarter
FROM {{daily_mean_prices}}
