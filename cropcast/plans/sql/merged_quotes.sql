-- One quote per state, commodity, district, market and day; live wins, then the latest.
SELECT * FROM {{merged_quotes}}
