WITH years AS (
    SELECT destination, definition, market, year,
           CASE max(month) WHEN 99 THEN 'full_year' WHEN 13 THEN 'annual' ELSE 'partial' END AS basis,
           count(DISTINCT month) FILTER (month <= 12) AS months,
           coalesce(sum(value) FILTER (month = 99), sum(value) FILTER (month = 13), sum(value))::BIGINT
               AS value
    FROM stored_facts
    WHERE month BETWEEN 1 AND 13 OR month = 99
    GROUP BY ALL
)
SELECT years.*,
       CASE WHEN earlier.value > 0 AND 'partial' NOT IN (years.basis, earlier.basis)
           THEN years.value / earlier.value - 1 END AS growth
FROM years
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM years) AS earlier
    USING (destination, definition, market, year)
