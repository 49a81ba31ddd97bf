SELECT destination, definition, market, year, month, if(abs(number) < 1e15, number, NULL) AS value
FROM ${keyed_observations}
WHERE month <= 12
