-- Chosen quotes of every request with their origin columns (shared by the request reports).
WITH h AS (SELECT *, lower(state) AS s, lower(district) AS d FROM {{clean_history}}),
l AS (SELECT *, lower(state) AS s, lower(district) AS d FROM {{clean_live}}),
req AS (
  SELECT request_id, coalesce(lower({{STRIP:state}}), '') AS rs,
         lower(coalesce({{STRIP:district}}, '')) AS rd, coalesce(lower({{STRIP:crop}}), '') AS rc
  FROM forecast_requests),
keys AS (SELECT DISTINCT rs, rd, rc FROM req WHERE rs <> '' AND rc <> ''),
hn AS (SELECT DISTINCT commodity FROM h WHERE commodity IS NOT NULL),
ln AS (SELECT DISTINCT commodity FROM l WHERE commodity IS NOT NULL),
crops AS (SELECT DISTINCT rc FROM keys),
hsel AS (
  SELECT c.rc, n.commodity FROM crops c JOIN hn n ON
    CASE WHEN EXISTS (SELECT 1 FROM hn x WHERE lower(x.commodity) = c.rc)
         THEN lower(n.commodity) = c.rc ELSE contains(lower(n.commodity), c.rc) END),
lsel AS (
  SELECT c.rc, n.commodity FROM crops c JOIN ln n ON
    CASE WHEN EXISTS (SELECT 1 FROM ln x WHERE lower(x.commodity) = c.rc)
         THEN lower(n.commodity) = c.rc ELSE contains(lower(n.commodity), c.rc) END),
hk AS (SELECT k.*, h.* EXCLUDE (s, d), h.s, h.d FROM keys k JOIN hsel USING (rc) JOIN h USING (commodity)),
lk AS (SELECT k.*, l.* EXCLUDE (s, d), l.s, l.d FROM keys k JOIN lsel USING (rc) JOIN l USING (commodity)),
counts AS (
  SELECT k.rs, k.rd, k.rc,
    (SELECT count(*) FROM hk WHERE hk.rs = k.rs AND hk.rd = k.rd AND hk.rc = k.rc AND hk.s = k.rs AND hk.d = k.rd) AS n_hd,
    (SELECT count(*) FROM hk WHERE hk.rs = k.rs AND hk.rd = k.rd AND hk.rc = k.rc AND hk.s = k.rs) AS n_hs,
    (SELECT count(*) FROM hk WHERE hk.rs = k.rs AND hk.rd = k.rd AND hk.rc = k.rc) AS n_hn,
    (SELECT count(*) FROM lk WHERE lk.rs = k.rs AND lk.rd = k.rd AND lk.rc = k.rc AND lk.s = k.rs AND lk.d = k.rd) AS n_ld,
    (SELECT count(*) FROM lk WHERE lk.rs = k.rs AND lk.rd = k.rd AND lk.rc = k.rc AND lk.s = k.rs) AS n_ls,
    (SELECT count(*) FROM lk WHERE lk.rs = k.rs AND lk.rd = k.rd AND lk.rc = k.rc) AS n_ln
  FROM keys k),
plan AS (
  SELECT *,
    CASE WHEN rd <> '' AND NOT (n_hd < 30 AND n_hs > n_hd) THEN 'district' ELSE 'state' END AS hscope,
    CASE WHEN rd <> '' AND n_ld > 0 THEN 'district' WHEN n_ls > 0 THEN 'state'
         WHEN n_ln > 0 THEN 'national' ELSE 'none' END AS lscope
  FROM counts),
hist_rows AS (
  SELECT hk.* FROM hk JOIN plan p USING (rs, rd, rc)
  WHERE hk.s = hk.rs AND (p.hscope = 'state' OR hk.d = hk.rd)),
live_rows AS (
  SELECT * FROM (
    SELECT lk.*, row_number() OVER (PARTITION BY lk.rs, lk.rd, lk.rc ORDER BY fetched_at, page_id, pos) AS fr,
           CASE p.lscope WHEN 'national' THEN 3000 ELSE 5000 END AS lim
    FROM lk JOIN plan p USING (rs, rd, rc)
    WHERE (p.lscope = 'district' AND lk.s = lk.rs AND lk.d = lk.rd)
       OR (p.lscope = 'state' AND lk.s = lk.rs) OR p.lscope = 'national')
  WHERE fr <= lim),
all_rows AS (
  SELECT rs, rd, rc, 'history' AS source, seq, NULL::BIGINT AS page_id, NULL::INTEGER AS pos,
         NULL::TIMESTAMPTZ AS fetched_at, 0 AS source_rank, state, district, market, commodity,
         arrival_date, modal_price, min_price, max_price FROM hist_rows
  UNION ALL
  SELECT rs, rd, rc, 'live', NULL::BIGINT, page_id, pos, fetched_at, 1, state, district, market,
         commodity, arrival_date, modal_price, min_price, max_price FROM live_rows),
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rs, rd, rc, arrival_date, market, district
                                 ORDER BY source_rank DESC, fetched_at DESC NULLS LAST,
                                          page_id DESC NULLS LAST, pos DESC NULLS LAST,
                                          seq DESC NULLS LAST) AS rn FROM all_rows)
  WHERE rn = 1),
decided AS (
  SELECT p.*, coalesce(m.n_merged, 0) AS n_merged,
         least(CASE p.lscope WHEN 'district' THEN n_ld WHEN 'state' THEN n_ls
                             WHEN 'national' THEN n_ln ELSE 0 END,
               CASE p.lscope WHEN 'national' THEN 3000 ELSE 5000 END) AS n_live,
         CASE WHEN p.hscope = 'district' THEN n_hd ELSE n_hs END AS n_hscope
  FROM plan p LEFT JOIN (SELECT rs, rd, rc, count(*) AS n_merged FROM merged GROUP BY ALL) m
    USING (rs, rd, rc)),
final AS (
  SELECT d.*, (d.n_merged < 30 AND d.n_hn > d.n_merged AND d.n_hscope + d.n_live > 0) AS fallback
  FROM decided d),
rows AS (
  SELECT m.*, CASE WHEN f.n_hscope = 0 THEN 'none' ELSE f.hscope END AS scope
  FROM merged m JOIN final f USING (rs, rd, rc) WHERE NOT f.fallback
  UNION ALL
  SELECT hk.rs, hk.rd, hk.rc, 'history', hk.seq, NULL::BIGINT, NULL::INTEGER, NULL::TIMESTAMPTZ, 0,
         hk.state, hk.district, hk.market, hk.commodity, hk.arrival_date, hk.modal_price,
         hk.min_price, hk.max_price, 'national'
  FROM hk JOIN final f USING (rs, rd, rc) WHERE f.fallback
  UNION ALL
  SELECT b.*, 'national' FROM all_rows b JOIN final f USING (rs, rd, rc)
  WHERE f.fallback AND b.source = 'live')
SELECT r.request_id, x.* EXCLUDE (rs, rd, rc)
FROM req r JOIN rows x USING (rs, rd, rc)
