-- Month with the highest mean modal price per state and commodity (earliest on ties).
WITH monthly AS (
  SELECT state, commodity, month(arrival_date) AS month, avg(modal_price) AS avg_price
  FROM {{clean_history}} GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state, commodity ORDER BY avg_price DESC, month) AS rk,
         count(*) OVER (PARTITION BY state, commodity) AS n_months
  FROM monthly)
SELECT state, commodity, CAST(month AS INTEGER) AS month,
       strftime(make_date(2000, month, 1), '%b') AS label, avg_price,
       CAST(n_months AS INTEGER) AS n_months
FROM ranked WHERE rk = 1
