-- Backfill headers: substring rules only; the first column claims each name.
WITH cols AS (
  SELECT file_id, CAST(unnest(range(len(parts))) AS INTEGER) AS pos, unnest(parts) AS header
  FROM (SELECT file_id, string_split(header_line, ',') AS parts FROM landed_headers
        WHERE source = 'backfill')),
rules AS (
  SELECT *, CASE
      WHEN contains(lower({{STRIP:header}}), 'state') THEN 'state'
      WHEN contains(lower({{STRIP:header}}), 'district') THEN 'district'
      WHEN contains(lower({{STRIP:header}}), 'market') THEN 'market'
      WHEN contains(lower({{STRIP:header}}), 'commodity') THEN 'commodity'
      WHEN contains(lower({{STRIP:header}}), 'arrival') THEN 'arrival_date'
      WHEN contains(lower({{STRIP:header}}), 'min') AND contains(lower({{STRIP:header}}), 'price') THEN 'min_price'
      WHEN contains(lower({{STRIP:header}}), 'max') AND contains(lower({{STRIP:header}}), 'price') THEN 'max_price'
      WHEN contains(lower({{STRIP:header}}), 'modal') AND contains(lower({{STRIP:header}}), 'price') THEN 'modal_price' END AS canon
  FROM cols)
SELECT file_id, pos, header,
       CASE WHEN canon IS NOT NULL AND row_number() OVER (PARTITION BY file_id, canon ORDER BY pos) = 1
            THEN canon END AS canonical
FROM rules
