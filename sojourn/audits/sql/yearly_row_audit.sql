WITH series AS (
    SELECT destination, definition, market, year,
           count(DISTINCT month) FILTER (month BETWEEN 1 AND 12) AS months,
           sum(value) FILTER (month BETWEEN 1 AND 12)::BIGINT AS monthly_sum,
           sum(value) FILTER (month = 13)::BIGINT AS annual,
           sum(value) FILTER (month = 99)::BIGINT AS full_year
    FROM stored_facts
    GROUP BY ALL
)
SELECT *, months > 0 AND annual IS NOT NULL AS mixed_grain,
       months = 12 AND full_year IS NULL AS total_missing,
       full_year IS NOT NULL AND (months < 12 OR full_year <> monthly_sum) AS total_wrong
FROM series
WHERE mixed_grain OR total_missing OR total_wrong
