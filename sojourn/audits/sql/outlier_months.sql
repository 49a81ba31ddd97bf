WITH centred AS (
    SELECT *, median(value::DOUBLE) OVER (PARTITION BY destination, definition, market, year) AS median
    FROM ${monthly_figures}
    QUALIFY count(*) OVER (PARTITION BY destination, definition, market, year) >= 6
),
scaled AS (
    SELECT *, median(abs(value - median)) OVER (PARTITION BY destination, definition, market, year)
        AS spread
    FROM centred
)
SELECT *, (value - median) / spread AS score
FROM scaled
WHERE spread > 0 AND abs(value - median) > 10 * spread
