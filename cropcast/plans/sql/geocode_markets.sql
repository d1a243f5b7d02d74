-- Best cached coordinates of every distinct place: first candidate with a non-zero cache hit.
WITH p AS (SELECT DISTINCT state, district, market FROM {{clean_history}}),
c AS (
  SELECT state, district, market,
    [coalesce(market, '') || ', ' || coalesce(district, '') || ', ' || coalesce(state, ''),
     coalesce(district, '') || ', ' || coalesce(state, ''),
     coalesce(market, '') || ', ' || coalesce(state, ''),
     coalesce(market, '') || ', India', coalesce(district, '') || ', India',
     coalesce(state, '') || ', India'] AS forms
  FROM p),
e AS (SELECT state, district, market, unnest(range(6)) AS pos, trim(unnest(forms), ', ') AS candidate FROM c),
cache AS (SELECT lower(query) AS k, arg_min(lat, entry_no) AS lat, arg_min(lon, entry_no) AS lon
          FROM geocache GROUP BY 1),
hits AS (SELECT e.*, cache.lat, cache.lon FROM e JOIN cache ON lower(e.candidate) = cache.k
         WHERE e.candidate <> '' AND cache.lat <> 0 AND cache.lon <> 0)
SELECT state, district, market, arg_min(candidate, pos) AS matched,
       arg_min(lat, pos) AS lat, arg_min(lon, pos) AS lon
FROM hits GROUP BY state, district, market
