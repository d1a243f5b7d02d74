-- Keys quoted in both sources, with history's latest and the winning live price.
WITH h AS (
  SELECT state, commodity, district, market, arrival_date,
         arg_max(modal_price, seq) AS history_price
  FROM {{clean_history}} GROUP BY ALL),
l AS (
  SELECT state, commodity, district, market, arrival_date,
         arg_max(modal_price, (fetched_at, page_id, pos)) AS live_price, count(*) AS n_live_versions
  FROM {{clean_live}} GROUP BY ALL)
SELECT h.state, h.commodity, h.district, h.market, h.arrival_date, history_price, live_price,
       n_live_versions, live_price <> history_price AS changed
FROM h JOIN l ON h.state IS NOT DISTINCT FROM l.state AND h.commodity IS NOT DISTINCT FROM l.commodity
             AND h.district IS NOT DISTINCT FROM l.district AND h.market IS NOT DISTINCT FROM l.market
             AND h.arrival_date = l.arrival_date
