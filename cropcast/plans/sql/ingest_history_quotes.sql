-- Clean history quotes: usable lines only, names title-cased, dates and prices parsed.
SELECT * FROM {{clean_history}}
