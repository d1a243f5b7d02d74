-- Per trainable series: feature rows (those after the first 365), distinct years, trees, folds.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY state, district, commodity ORDER BY arrival_date) AS rn
  FROM {{daily_mean_prices}}),
kept AS (SELECT * FROM d WHERE rn > 365)
SELECT state, district, commodity, count(*) AS n_records,
       CAST(count(DISTINCT year(arrival_date)) AS INTEGER) AS n_years,
       CAST(least(500, 100 + 50 * count(DISTINCT year(arrival_date))) AS INTEGER) AS n_estimators,
       CAST(least(5, greatest(2, count(*) // 50)) AS INTEGER) AS n_folds
FROM kept GROUP BY ALL HAVING count(*) >= 30
