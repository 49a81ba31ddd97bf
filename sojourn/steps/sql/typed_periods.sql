SELECT destination_code, definition, market_code, year_number AS year, month_number AS month, value
FROM ${checked_observations}
