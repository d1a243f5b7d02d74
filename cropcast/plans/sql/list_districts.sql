-- Sorted distinct non-blank districts per state with the state's count.
WITH pairs AS (
  SELECT DISTINCT state, district FROM (
    SELECT state, district FROM {{clean_history}}
    UNION ALL SELECT state, district FROM {{clean_live}})
  WHERE state IS NOT NULL AND district IS NOT NULL AND district <> '')
SELECT state, district,
       CAST(row_number() OVER (PARTITION BY state ORDER BY district COLLATE "C") AS INTEGER) AS ord,
       count(*) OVER (PARTITION BY state) AS n_districts
FROM pairs
