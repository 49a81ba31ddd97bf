WITH pairs AS (
    SELECT destination, definition[2:] AS variant, market, year, month,
           sum(value) FILTER (definition LIKE 'N%') AS night_figure,
           sum(value) FILTER (definition LIKE 'A%') AS arrival_figure
    FROM stored_facts
    WHERE month BETWEEN 1 AND 13
    GROUP BY ALL
),
used AS (
    SELECT * FROM pairs
    WHERE night_figure IS NOT NULL AND arrival_figure IS NOT NULL
    QUALIFY month <= 12 OR count(*) OVER (PARTITION BY destination, variant, market, year) = 1
)
SELECT destination, variant, market, year, count(*) FILTER (month <= 12) AS months,
       sum(night_figure)::BIGINT AS nights, sum(arrival_figure)::BIGINT AS arrivals,
       CASE WHEN arrivals > 0 THEN nights / arrivals END AS stay
FROM used
GROUP BY destination, variant, market, year
