SELECT * FROM (FROM ${integer_measure} WHERE month <= 12)
QUALIFY bool_or(month = 1) OVER (PARTITION BY destination, definition, market, year)
