-- Change against the same month's mean one year earlier; 0 without it or with one year.
WITH d AS (SELECT *, year(arrival_date) AS y, month(arrival_date) AS m FROM {{daily_mean_prices}}),
ym AS (SELECT state, district, commodity, y, m, avg(modal_price) AS mean FROM d GROUP BY ALL),
span AS (SELECT state, district, commodity, min(y) = max(y) AS single FROM d GROUP BY ALL)
SELECT d.state, d.district, d.commodity, d.arrival_date,
  CASE WHEN s.single OR p.mean IS NULL OR p.mean <= 0 THEN 0.0
       ELSE (d.modal_price - p.mean) / p.mean END AS yoy_month_change
FROM d
JOIN span s ON d.state IS NOT DISTINCT FROM s.state AND d.district IS NOT DISTINCT FROM s.district
           AND d.commodity IS NOT DISTINCT FROM s.commodity
LEFT JOIN ym p ON d.state IS NOT DISTINCT FROM p.state AND d.district IS NOT DISTINCT FROM p.district
              AND d.commodity IS NOT DISTINCT FROM p.commodity AND p.y = d.y - 1 AND p.m = d.m
