WITH years AS (
    SELECT *, max(value) FILTER (market = 'Total foreign and domestic')
        OVER (PARTITION BY destination, definition, year) AS total
    FROM ${yearly_values}
)
SELECT destination, definition, year,
       row_number() OVER (PARTITION BY destination, definition, year ORDER BY value DESC, market)
           AS position,
       market, value, CASE WHEN total > 0 THEN value / total END AS share
FROM years
WHERE market <> 'Total foreign and domestic' AND value > 0
QUALIFY position <= 10
