WITH years AS (
    SELECT destination, definition, year, value, value >= 2000000 AS is_upper,
           year - row_number() OVER (PARTITION BY destination, definition, value >= 2000000 ORDER BY year)
               AS spell
    FROM ${yearly_values}
    WHERE market = 'Total foreign and domestic'
),
earlier AS (
    SELECT destination, definition, year + 1 AS year, value AS previous_value, is_upper AS was_upper,
           count(*) OVER (PARTITION BY destination, definition, is_upper, spell) AS years_before
    FROM years
)
SELECT destination, definition, year, value, previous_value,
       if(is_upper, 'promoted', 'relegated') AS move, years_before
FROM years JOIN earlier USING (destination, definition, year)
WHERE is_upper <> was_upper
