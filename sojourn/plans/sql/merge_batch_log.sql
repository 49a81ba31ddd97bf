WITH verdicts AS (
    SELECT batch_id, count(*) AS batch_rows,
           count(*) = count(DISTINCT (destination, definition, market, year, month)) FILTER (
               destination IS NOT NULL AND definition IS NOT NULL AND market IS NOT NULL
               AND year IS NOT NULL AND month IS NOT NULL) AS accepted
    FROM staged_facts
    GROUP BY batch_id
),
held AS (
    SELECT destination, definition, market, year, month, list(DISTINCT value) AS stored_values
    FROM stored_facts
    GROUP BY ALL
),
turns AS (
    SELECT batch_id, value,
           if(row_number() OVER figure = 1, stored_values, [lag(value) OVER figure]) AS found
    FROM staged_facts
    JOIN verdicts USING (batch_id)
    LEFT JOIN held USING (destination, definition, market, year, month)
    WHERE accepted
    WINDOW figure AS (PARTITION BY destination, definition, market, year, month ORDER BY batch_id)
)
SELECT batch_id, batch_rows, accepted,
       count(value) FILTER (found IS NULL) AS inserted,
       count(value) FILTER (found <> [value]) AS changed,
       count(value) FILTER (found = [value]) AS unchanged
FROM verdicts LEFT JOIN turns USING (batch_id)
GROUP BY ALL
