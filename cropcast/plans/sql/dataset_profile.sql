-- Profile of the raw history lines before cleaning.
SELECT count(*) AS n_rows, 10 AS n_columns,
       min(p.arrival_date) AS date_min, max(p.arrival_date) AS date_max,
       count(*) FILTER (WHERE p.arrival_date IS NULL) AS n_bad_dates,
       count(DISTINCT raw.commodity) AS n_commodities,
       count(DISTINCT raw.state) AS n_states,
       count(DISTINCT raw.district) AS n_districts,
       min(p.modal_price) AS price_min, max(p.modal_price) AS price_max,
       count(*) FILTER (WHERE p.modal_price IS NULL) AS n_null_prices,
       []::VARCHAR[] AS missing_columns
FROM {{parsed_history}} p
JOIN price_quotes raw USING (line_id)
