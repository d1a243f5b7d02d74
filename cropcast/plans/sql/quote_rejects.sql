-- Lines and records dropped by cleaning, with the first failing reason.
SELECT 'history' AS source, line_id, NULL::BIGINT AS page_id, NULL::INTEGER AS pos,
       CASE WHEN arrival_date IS NULL THEN 'bad_date'
            WHEN modal_price IS NULL THEN 'bad_price'
            ELSE 'non_positive_price' END AS reason,
       raw_date, raw_price
FROM {{parsed_history}}
WHERE arrival_date IS NULL OR modal_price IS NULL OR modal_price <= 0
UNION ALL
SELECT 'live', NULL::BIGINT, page_id, pos,
       CASE WHEN arrival_date IS NULL THEN 'bad_date'
            WHEN modal_price IS NULL THEN 'bad_price'
            ELSE 'non_positive_price' END,
       raw_date, raw_price
FROM {{parsed_live}}
WHERE arrival_date IS NULL OR modal_price IS NULL OR modal_price <= 0
