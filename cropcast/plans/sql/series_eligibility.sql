-- Observed dates, feature rows and status per daily series.
SELECT state, district, commodity, n_dates,
  CASE WHEN n_dates < 10 THEN 0 ELSE greatest(n_dates - 365, 0) END AS n_feature_rows,
  CASE WHEN n_dates < 10 THEN 'too_few_dates'
       WHEN greatest(n_dates - 365, 0) < 30 THEN 'no_model' ELSE 'trainable' END AS status
FROM (SELECT state, district, commodity, count(*) AS n_dates FROM {{daily_mean_prices}} GROUP BY ALL)
