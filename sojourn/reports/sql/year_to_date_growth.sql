WITH years AS (
    SELECT destination, definition, market, year, count(*) AS months, max(month) AS last_month,
           sum(value)::BIGINT AS value,
           CASE WHEN count(year_ago) = count(*) THEN sum(year_ago)::BIGINT END AS previous_value
    FROM ${paired_figures}
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_value > 0 THEN value / previous_value - 1 END AS growth FROM years
