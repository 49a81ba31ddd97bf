SELECT destination, definition, market, year, month, value, if(month = 13, 'annual', 'monthly') AS grain
FROM ${keyed_observations}
WHERE month <> 13 OR value IS NOT NULL
