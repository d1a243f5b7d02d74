SELECT * FROM {{_landed_quotes}}
