WITH years AS ${yearly_values},
baselines AS (
    SELECT destination, definition, market, value AS baseline FROM years WHERE year = 2019 AND value > 0
)
SELECT destination, definition, market, year, value, baseline, 100 * value / baseline AS recovery,
       min(year) FILTER (value >= baseline)
           OVER (PARTITION BY destination, definition, market ORDER BY year) AS regained_in
FROM years JOIN baselines USING (destination, definition, market)
WHERE year > 2019
