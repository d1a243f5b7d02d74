-- Lines of landed CSV files, split and named by their own file's header.
WITH named AS (
  SELECT file_id, pos, coalesce(canonical, CASE WHEN lower({{STRIP:header}}) IN ('variety', 'grade')
    THEN lower({{STRIP:header}}) END) AS name
  FROM {{_header_names}}),
places AS (
  SELECT file_id, max(pos) + 1 AS n_columns,
    min(pos) FILTER (name = 'state') AS p_state, min(pos) FILTER (name = 'district') AS p_district,
    min(pos) FILTER (name = 'market') AS p_market, min(pos) FILTER (name = 'commodity') AS p_commodity,
    min(pos) FILTER (name = 'variety') AS p_variety, min(pos) FILTER (name = 'grade') AS p_grade,
    min(pos) FILTER (name = 'arrival_date') AS p_date, min(pos) FILTER (name = 'min_price') AS p_min,
    min(pos) FILTER (name = 'max_price') AS p_max, min(pos) FILTER (name = 'modal_price') AS p_modal
  FROM named GROUP BY file_id),
split AS (
  SELECT line_id, file_id, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: nullif(CASE WHEN regexp_full_match(f, '"(?s:.*)"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS f
  FROM landed_lines),
raw AS (
  SELECT line_id, file_id, f[p_state + 1] AS state, f[p_district + 1] AS district, f[p_market + 1] AS market,
    f[p_commodity + 1] AS commodity, f[p_variety + 1] AS variety, f[p_grade + 1] AS grade, f[p_date + 1] AS arrival_date,
    f[p_min + 1] AS min_price, f[p_max + 1] AS max_price, f[p_modal + 1] AS modal_price
  FROM split JOIN places USING (file_id) WHERE len(f) <= n_columns),
parsed AS (
  SELECT line_id, file_id, {{TITLE:state}} AS state, {{TITLE:district}} AS district, {{TITLE:market}} AS market,
    {{TITLE:commodity}} AS commodity, variety, grade, {{DATE:arrival_date}} AS arrival_date,
    {{PRICE:min_price}} AS min_price, {{PRICE:max_price}} AS max_price, {{PRICE:modal_price}} AS modal_price
  FROM raw)
SELECT * FROM parsed WHERE arrival_date IS NOT NULL AND modal_price > 0
