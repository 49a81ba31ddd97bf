SELECT destination, definition, market, year, month, value
FROM ${checked_observations}
WHERE destination IS NOT NULL AND market IS NOT NULL
