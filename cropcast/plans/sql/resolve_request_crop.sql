-- Commodities each request's crop text selects per source: exact name anywhere, else substring.
WITH req AS (SELECT request_id, coalesce(lower({{STRIP:crop}}), '') AS c FROM forecast_requests),
names AS (
  SELECT DISTINCT 'history' AS source, commodity FROM {{clean_history}} WHERE commodity IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'live', commodity FROM {{clean_live}} WHERE commodity IS NOT NULL),
exact AS (SELECT DISTINCT r.c, n.source FROM req r JOIN names n ON lower(n.commodity) = r.c WHERE r.c <> '')
SELECT r.request_id, n.source,
       CASE WHEN r.c = '' THEN 'all' WHEN e.c IS NOT NULL THEN 'exact' ELSE 'contains' END AS mode,
       n.commodity
FROM req r JOIN names n ON r.c = '' OR contains(lower(n.commodity), r.c)
LEFT JOIN exact e ON e.c = r.c AND e.source = n.source
WHERE r.c = '' OR e.c IS NULL OR lower(n.commodity) = r.c
