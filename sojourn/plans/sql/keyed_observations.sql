-- The rows of the extract whose whole key can be read.
SELECT destination, definition, market, year_number AS year, month_number AS month, value, figure,
       number, destination_code, market_code,
       make_date(year_number, least(month_number, 12), if(month_number = 13, 31, 1)) AS date
FROM ${checked_observations}
WHERE destination IS NOT NULL AND definition IS NOT NULL AND market IS NOT NULL
  AND year_number IS NOT NULL AND month_number IS NOT NULL
