SELECT destination, definition, market, year, sum(value) FILTER (month <= 12)::BIGINT AS monthly_sum,
       max(value) FILTER (month = 13) AS annual, annual - monthly_sum AS difference,
       CASE WHEN annual IS NULL THEN 'no_annual' WHEN difference = 0 THEN 'equal' ELSE 'differs' END
           AS state
FROM ${integer_measure}
GROUP BY destination, definition, market, year
HAVING count(DISTINCT month) FILTER (month <= 12) = 12
