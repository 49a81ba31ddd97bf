WITH years AS (
    SELECT destination, definition, market, year, sum(value)::BIGINT AS total,
           first(month ORDER BY value DESC, month) AS peak_month,
           first(month ORDER BY value, month) AS low_month,
           max(value) / sum(value) AS peak_share, list(value) AS figures
    FROM ${monthly_figures}
    GROUP BY ALL
    HAVING count(*) = 12 AND min(value) >= 0 AND sum(value) > 0
)
SELECT * EXCLUDE (figures),
       list_sum(list_transform(figures, lambda a: list_sum(list_transform(figures, lambda b: abs(a - b)))))
           / (24 * total) AS gini
FROM years
