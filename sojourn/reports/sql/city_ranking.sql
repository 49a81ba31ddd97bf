WITH ranked AS (
    SELECT destination, definition, market, year, value,
           rank() OVER (league ORDER BY value DESC) AS rank, count(*) OVER league AS league_size,
           CASE WHEN sum(value) OVER league > 0 THEN value / sum(value) OVER league END AS share
    FROM ${yearly_values}
    WINDOW league AS (PARTITION BY market, year, definition[1])
)
SELECT ranked.*, earlier.rank AS previous_rank
FROM ranked
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM ranked) AS earlier
    USING (destination, definition, market, year)
