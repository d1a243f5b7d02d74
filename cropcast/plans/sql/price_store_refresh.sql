-- One current quote per market and day: live over backfill over landed files over history, then the latest.
WITH stops AS (SELECT run_id, min(page_no) AS stop FROM backfill_pages WHERE len(records) = 0 GROUP BY 1),
flat AS (
  SELECT run_id, page_no, unnest(range(len(records))) AS pos, unnest(records) AS rec
  FROM backfill_pages LEFT JOIN stops USING (run_id) WHERE stop IS NULL OR page_no < stop),
backfill AS (
  SELECT run_id, page_no, pos, {{TITLE:rec.state}} AS state, {{TITLE:rec.commodity}} AS commodity,
    {{TITLE:rec.district}} AS district, {{TITLE:rec.market}} AS market, {{DATE:rec.arrival_date}} AS arrival_date,
    rec.variety AS variety, rec.grade AS grade, {{PRICE:rec.min_price}} AS min_price,
    {{PRICE:rec.max_price}} AS max_price, {{PRICE:rec.modal_price}} AS modal_price
  FROM flat),
quotes AS (
  SELECT state, commodity, district, market, arrival_date, variety, grade, min_price, max_price, modal_price,
    'history' AS source, 0 AS strength, seq AS a, 0 AS b, 0 AS c FROM {{clean_history}}
  UNION ALL SELECT state, commodity, district, market, arrival_date, variety, grade, min_price, max_price, modal_price,
    'file', 1, line_id, 0, 0 FROM {{_landed_quotes}}
  UNION ALL SELECT state, commodity, district, market, arrival_date, variety, grade, min_price, max_price, modal_price,
    'backfill', 2, run_id, page_no, pos FROM backfill WHERE arrival_date IS NOT NULL AND modal_price > 0
  UNION ALL SELECT state, commodity, district, market, arrival_date, variety, grade, min_price, max_price, modal_price,
    'live', 3, epoch_us(fetched_at), page_id, pos FROM {{clean_live}}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state, commodity, district, market, arrival_date
    ORDER BY strength DESC, a DESC, b DESC, c DESC) AS place
  FROM quotes),
counted AS (
  SELECT state, commodity, district, market, arrival_date, count(*) AS n_quotes,
    CAST(count(DISTINCT source) AS INTEGER) AS n_sources
  FROM quotes GROUP BY ALL)
SELECT r.state, r.commodity, r.district, r.market, r.arrival_date, variety, grade, min_price, max_price, modal_price,
  source, n_quotes, n_sources
FROM ranked r JOIN counted c ON r.state IS NOT DISTINCT FROM c.state AND r.commodity IS NOT DISTINCT FROM c.commodity
  AND r.district IS NOT DISTINCT FROM c.district AND r.market IS NOT DISTINCT FROM c.market
  AND r.arrival_date = c.arrival_date
WHERE place = 1
