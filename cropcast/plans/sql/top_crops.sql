-- Each requested state's 50 most frequent crops, or 11 defaults when it has no rows.
WITH freq AS (
  SELECT state, commodity, count(*) AS n_rows
  FROM (SELECT state, commodity FROM {{clean_history}} UNION ALL SELECT state, commodity FROM {{clean_live}})
  WHERE commodity IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
clean_states AS (SELECT lower(state) AS k, min(state) AS state FROM freq GROUP BY 1),
asked AS (
  SELECT lower({{STRIP:state}}) AS k, min({{STRIP:state}}) AS asked FROM forecast_requests
  WHERE {{STRIP:state}} <> '' GROUP BY 1),
ranked AS (
  SELECT lower(state) AS k, commodity, n_rows,
         row_number() OVER (PARTITION BY lower(state) ORDER BY n_rows DESC, commodity COLLATE "C") AS rank
  FROM freq),
defaults AS (
  SELECT unnest(['Wheat', 'Rice', 'Potato', 'Tomato', 'Onion', 'Capsicum', 'Brinjal', 'Cauliflower',
                 'Carrot', 'Garlic', 'Ginger']) AS commodity, unnest(range(1, 12)) AS rank)
SELECT c.state, CAST(r.rank AS INTEGER) AS rank, r.commodity, r.n_rows, false AS is_default
FROM asked a JOIN clean_states c USING (k) JOIN ranked r USING (k) WHERE r.rank <= 50
UNION ALL
SELECT a.asked, CAST(d.rank AS INTEGER), d.commodity, 0::BIGINT, true
FROM asked a LEFT JOIN clean_states c USING (k), defaults d WHERE c.k IS NULL
