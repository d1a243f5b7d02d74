-- Calendar-day grid from each series' first to last date; gaps are NULL.
WITH d AS (SELECT * FROM {{daily_mean_prices}}),
b AS (SELECT state, district, commodity, min(arrival_date) AS lo, max(arrival_date) AS hi FROM d GROUP BY ALL),
g AS (SELECT state, district, commodity,
             CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS arrival_date FROM b)
SELECT g.state, g.district, g.commodity, g.arrival_date, d.modal_price
FROM g LEFT JOIN d ON g.state IS NOT DISTINCT FROM d.state AND g.district IS NOT DISTINCT FROM d.district
                  AND g.commodity IS NOT DISTINCT FROM d.commodity AND g.arrival_date = d.arrival_date
