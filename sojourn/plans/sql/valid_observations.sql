WITH usable AS (
    SELECT destination, definition, market, year, month, figure AS value, date
    FROM ${keyed_observations}
    WHERE figure IS NOT NULL
),
monthly AS (
    SELECT * FROM usable
    WHERE month <= 12
    WINDOW series AS (PARTITION BY destination, definition, market, year)
    QUALIFY min(month) OVER series = 1 AND count(DISTINCT month) OVER series = max(month) OVER series
)
SELECT * FROM monthly
UNION ALL
SELECT * FROM usable WHERE month = 13 AND destination NOT IN (SELECT destination FROM monthly)
