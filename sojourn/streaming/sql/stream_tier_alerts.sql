WITH figures AS (
    SELECT destination, definition, year, month, first(value ORDER BY batch_id DESC, value DESC) AS figure
    FROM staged_facts
    WHERE market = 'Total foreign and domestic' AND month BETWEEN 1 AND 12
      AND destination IS NOT NULL AND definition IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
summed AS (
    SELECT *, sum(figure) OVER (PARTITION BY destination, definition, year ORDER BY month) AS running
    FROM figures
)
SELECT destination, definition, year, sum(figure)::BIGINT AS total, count(*) AS months,
       min(month) FILTER (running >= 2000000) AS crossing_month
FROM summed
GROUP BY ALL
HAVING sum(figure) >= 2000000
