-- Slugs shared by saved models of different trimmed, lower-cased keys.
SELECT slug, count(DISTINCT (lower(trim(state)), lower(trim(district)), lower(trim(crop)))) AS n_keys,
       count(*) AS n_models
FROM saved_models GROUP BY slug HAVING n_keys >= 2
