WITH donors AS (
    SELECT * FROM ${monthly_figures}
    WHERE market = 'Total foreign and domestic'
    QUALIFY count(*) OVER (PARTITION BY destination, definition, year) = 12
),
shares AS (
    SELECT definition[1] AS indicator, year, month, sum(value) / sum(sum(value)) OVER whole AS share
    FROM donors
    GROUP BY definition[1], year, month
    WINDOW whole AS (PARTITION BY definition[1], year)
    QUALIFY sum(sum(value)) OVER whole > 0
),
targets AS (
    SELECT destination, definition, definition[1] AS indicator, year, sum(value)::BIGINT AS annual
    FROM stored_facts
    WHERE market = 'Total foreign and domestic' AND month BETWEEN 1 AND 13
    GROUP BY ALL
    HAVING min(month) = 13
)
SELECT destination, definition, year, month, annual, share, annual * share AS estimate
FROM targets JOIN shares USING (indicator, year)
