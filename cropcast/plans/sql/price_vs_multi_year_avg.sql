-- Each daily price over its series' multi-year mean for the month, minus 1.
WITH d AS (SELECT *, year(arrival_date) AS y, month(arrival_date) AS m FROM {{daily_mean_prices}}),
ym AS (SELECT state, district, commodity, y, m, avg(modal_price) AS mean FROM d GROUP BY ALL),
a AS (SELECT state, district, commodity, m, avg(mean) AS a FROM ym GROUP BY ALL),
span AS (SELECT state, district, commodity, min(y) = max(y) AS single FROM d GROUP BY ALL)
SELECT d.state, d.district, d.commodity, d.arrival_date,
  CASE WHEN s.single THEN 0.0 ELSE d.modal_price / a.a - 1 END AS price_vs_5yr_avg
FROM d
JOIN span s ON d.state IS NOT DISTINCT FROM s.state AND d.district IS NOT DISTINCT FROM s.district
           AND d.commodity IS NOT DISTINCT FROM s.commodity
JOIN a ON d.state IS NOT DISTINCT FROM a.state AND d.district IS NOT DISTINCT FROM a.district
      AND d.commodity IS NOT DISTINCT FROM a.commodity AND a.m = d.m
