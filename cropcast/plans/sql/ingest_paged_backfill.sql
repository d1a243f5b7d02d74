-- Backfill rows of each run's pages before its first empty page.
WITH stops AS (SELECT run_id, min(page_no) AS stop FROM backfill_pages WHERE len(records) = 0 GROUP BY 1),
kept AS (SELECT p.* FROM backfill_pages p LEFT JOIN stops s USING (run_id)
         WHERE s.stop IS NULL OR p.page_no < s.stop),
flat AS (SELECT run_id, page_no, unnest(range(len(records))) AS pos, unnest(records) AS rec FROM kept),
parsed AS (
  SELECT run_id, page_no, CAST(pos AS INTEGER) AS pos,
    {{STRIP:rec.state}} AS state, {{STRIP:rec.district}} AS district,
    {{STRIP:rec.market}} AS market, {{STRIP:rec.commodity}} AS commodity,
    rec.variety AS variety, rec.grade AS grade, {{DATE:rec.arrival_date}} AS arrival_date,
    {{PRICE:rec.min_price}} AS min_price, {{PRICE:rec.max_price}} AS max_price,
    {{PRICE:rec.modal_price}} AS modal_price
  FROM flat)
SELECT * FROM parsed WHERE arrival_date IS NOT NULL AND modal_price IS NOT NULL
