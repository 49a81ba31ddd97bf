SELECT destination_code, definition, market_code, year_number AS year,
       count(DISTINCT month_number) AS months, max(month_number) AS last_month,
       sum(figure)::BIGINT AS total, months = last_month AS unbroken,
       if(unbroken, count(DISTINCT month_number) FILTER (month_number IN (5, 8, 11, 12)), 0) AS seasons,
       CASE WHEN months = 12 THEN total END AS full_year
FROM ${checked_observations}
WHERE destination_code IS NOT NULL AND definition IS NOT NULL AND market_code IS NOT NULL
  AND year_number IS NOT NULL AND month_number <= 12 AND figure IS NOT NULL
GROUP BY destination_code, definition, market_code, year_number
