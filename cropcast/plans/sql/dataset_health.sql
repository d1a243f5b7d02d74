-- Record count, loaded flag and date range of the clean history.
SELECT count(*) AS n_records, count(*) > 0 AS loaded,
       min(arrival_date) AS date_from, max(arrival_date) AS date_to
FROM {{clean_history}}
