-- Mean modal price of merged quotes per series and observed day.
SELECT * FROM {{daily_mean_prices}}
