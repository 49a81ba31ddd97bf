SELECT destination, definition, market, year, month, figure AS value
FROM ${keyed_observations}
WHERE figure IS NOT NULL
