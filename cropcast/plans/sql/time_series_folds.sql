-- Expanding-window folds of every trainable series with sizes, date ranges and skip flags.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY state, district, commodity ORDER BY arrival_date) AS rn
  FROM {{daily_mean_prices}}),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY state, district, commodity ORDER BY arrival_date) AS k_rn
  FROM d WHERE rn > 365),
plan AS (
  SELECT state, district, commodity, count(*) AS n,
         least(5, greatest(2, count(*) // 50)) AS k
  FROM kept GROUP BY ALL HAVING count(*) >= 30),
folds AS (
  SELECT *, n // (k + 1) AS t, unnest(range(k)) AS fold FROM plan),
bounds AS (SELECT *, n - (k - fold) * t AS n_train FROM folds)
SELECT b.state, b.district, b.commodity, CAST(b.fold AS INTEGER) AS fold,
       count(*) FILTER (WHERE k_rn <= n_train) AS n_train,
       count(*) FILTER (WHERE k_rn > n_train AND k_rn <= n_train + t) AS n_test,
       min(arrival_date) FILTER (WHERE k_rn <= n_train) AS train_from,
       max(arrival_date) FILTER (WHERE k_rn <= n_train) AS train_to,
       min(arrival_date) FILTER (WHERE k_rn > n_train AND k_rn <= n_train + t) AS test_from,
       max(arrival_date) FILTER (WHERE k_rn > n_train AND k_rn <= n_train + t) AS test_to,
       bool_or(n_train < 15 OR t < 5) AS skipped
FROM bounds b JOIN kept USING (state, district, commodity)
GROUP BY b.state, b.district, b.commodity, b.fold
