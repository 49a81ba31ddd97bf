WITH origins AS (
    SELECT *, sum(value) OVER city AS whole,
           sum(value) OVER (city ORDER BY value DESC, market) AS running,
           row_number() OVER (city ORDER BY value DESC, market) AS place
    FROM ${yearly_values}
    WHERE market <> 'Total foreign and domestic' AND value > 0
    WINDOW city AS (PARTITION BY destination, definition, year)
)
SELECT destination, definition, year, count(*) AS markets, sum(value)::BIGINT AS markets_sum,
       max(value / whole) AS top_share, sum(pow(value / whole, 2)) AS concentration,
       min(place) FILTER (5 * running >= 4 * whole) AS core_markets
FROM origins
GROUP BY ALL
