SELECT * FROM ${facts_from_extract}
QUALIFY count(*) OVER (PARTITION BY destination, definition, market, year, month) = 1
