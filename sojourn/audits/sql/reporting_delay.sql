WITH periods AS (
    SELECT *, year * 12 + month AS period,
           period - row_number() OVER (PARTITION BY destination, definition ORDER BY year, month)
               AS stretch
    FROM ${monthly_figures}
    WHERE market = 'Total foreign and domestic'
),
measured AS (
    SELECT *, count(*) OVER (PARTITION BY destination, definition, stretch) AS run FROM periods
)
SELECT destination, definition, max(year) AS last_year, arg_max(month, period) AS last_month,
       (SELECT max(period) FROM periods) - max(period) AS months_behind, count(*) AS reported,
       max(period) - min(period) + 1 - count(*) AS missing, max(run) AS longest_run
FROM measured
GROUP BY destination, definition
