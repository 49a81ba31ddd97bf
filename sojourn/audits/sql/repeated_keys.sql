SELECT destination, definition, market, year, month, count(*) AS copies,
       count(DISTINCT value) AS distinct_values,
       count(DISTINCT (destination_code, market_code)) AS code_pairs,
       CASE WHEN code_pairs > 1 THEN 'shared_label' WHEN distinct_values > 1 THEN 'conflict'
            ELSE 'repeat' END AS cause
FROM ${keyed_observations}
WHERE value IS NOT NULL
GROUP BY destination, definition, market, year, month
HAVING copies > 1
