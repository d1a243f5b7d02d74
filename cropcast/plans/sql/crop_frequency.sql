-- Quote rows per state and commodity over clean history and live, no dedup.
SELECT state, commodity, count(*) AS n_rows
FROM (SELECT state, commodity FROM {{clean_history}}
      UNION ALL SELECT state, commodity FROM {{clean_live}})
WHERE commodity IS NOT NULL
GROUP BY state, commodity
