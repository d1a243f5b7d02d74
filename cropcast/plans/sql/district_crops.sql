-- The 50 most quoted crops of every district over clean history and live; ties by name.
SELECT state, district,
       CAST(row_number() OVER (PARTITION BY state, district ORDER BY count(*) DESC, commodity) AS INTEGER) AS rank,
       commodity, count(*) AS n_rows
FROM (SELECT state, district, commodity FROM {{clean_history}}
      UNION ALL SELECT state, district, commodity FROM {{clean_live}})
WHERE state IS NOT NULL AND district <> '' AND commodity IS NOT NULL
GROUP BY state, district, commodity
QUALIFY rank <= 50
