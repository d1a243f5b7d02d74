-- Ordered geocoding candidates of every distinct place of the clean history.
WITH p AS (SELECT DISTINCT state, district, market FROM {{clean_history}}),
c AS (
  SELECT state, district, market,
    [coalesce(market, '') || ', ' || coalesce(district, '') || ', ' || coalesce(state, ''),
     coalesce(district, '') || ', ' || coalesce(state, ''),
     coalesce(market, '') || ', ' || coalesce(state, ''),
     coalesce(market, '') || ', India', coalesce(district, '') || ', India',
     coalesce(state, '') || ', India'] AS forms
  FROM p),
e AS (SELECT state, district, market, unnest(range(6)) AS pos, unnest(forms) AS f FROM c)
SELECT state, district, market, CAST(pos AS INTEGER) AS pos, trim(f, ', ') AS candidate
FROM e WHERE trim(f, ', ') <> ''
