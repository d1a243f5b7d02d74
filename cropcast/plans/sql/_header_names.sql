-- Canonical name of every column of every landed header; exact aliases first, then rules.
WITH cols AS (
  SELECT file_id, CAST(unnest(range(len(parts))) AS INTEGER) AS pos, unnest(parts) AS raw
  FROM (SELECT file_id, string_split(header_line, ',') AS parts FROM landed_headers)),
named AS (SELECT file_id, pos, raw, {{STRIP:raw}} AS header FROM cols),
rules AS (
  SELECT *, CASE
      WHEN header IN ('state', 'State') THEN 'state'
      WHEN header IN ('district', 'District') THEN 'district'
      WHEN header IN ('market', 'Market', 'market_name') THEN 'market'
      WHEN header IN ('commodity', 'Commodity', 'crop', 'Crop') THEN 'commodity'
      WHEN header IN ('arrival_date', 'Arrival_Date', 'date', 'Date') THEN 'arrival_date'
      WHEN header IN ('min_price', 'Min_Price', 'minimum_price') THEN 'min_price'
      WHEN header IN ('max_price', 'Max_Price', 'maximum_price') THEN 'max_price'
      WHEN header IN ('modal_price', 'Modal_Price', 'modal price') THEN 'modal_price' END AS exact,
    CASE
      WHEN contains(lower(header), 'state') THEN 'state'
      WHEN contains(lower(header), 'district') THEN 'district'
      WHEN contains(lower(header), 'market') THEN 'market'
      WHEN contains(lower(header), 'commodity') OR contains(lower(header), 'crop') THEN 'commodity'
      WHEN contains(lower(header), 'arrival') THEN 'arrival_date'
      WHEN contains(lower(header), 'min') AND contains(lower(header), 'price') THEN 'min_price'
      WHEN contains(lower(header), 'max') AND contains(lower(header), 'price') THEN 'max_price'
      WHEN contains(lower(header), 'modal') AND contains(lower(header), 'price') THEN 'modal_price' END AS fuzzy
  FROM named),
claimed AS (
  SELECT *, coalesce(exact, fuzzy) AS canon,
         row_number() OVER (PARTITION BY file_id, coalesce(exact, fuzzy)
                            ORDER BY exact IS NOT NULL DESC, pos) AS claim
  FROM rules)
SELECT file_id, pos, raw AS header, CASE WHEN canon IS NOT NULL AND claim = 1 THEN canon END AS canonical
FROM claimed
