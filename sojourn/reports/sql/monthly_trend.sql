SELECT *, CASE WHEN year_ago > 0 THEN value / year_ago - 1 END AS growth,
       CASE WHEN count(*) OVER twelve = 12 THEN (sum(value) OVER twelve)::BIGINT END AS trailing_year
FROM ${paired_figures}
WINDOW twelve AS (
    PARTITION BY destination, definition, market ORDER BY year * 12 + month RANGE 11 PRECEDING)
