WITH offered AS (
    SELECT destination, definition, market, year, month, sum(value)::BIGINT AS source_value
    FROM ${valid_observations}
    GROUP BY ALL
),
held AS (
    SELECT destination, definition, market, year, month, sum(value)::BIGINT AS stored_value
    FROM stored_facts
    WHERE month BETWEEN 1 AND 13
    GROUP BY ALL
)
SELECT *, CASE WHEN stored_value IS NULL THEN 'only_source' WHEN source_value IS NULL THEN 'only_stored'
               ELSE 'revised' END AS state,
       year BETWEEN 2023 AND 2025 AS in_window
FROM offered FULL JOIN held USING (destination, definition, market, year, month)
WHERE source_value IS DISTINCT FROM stored_value
