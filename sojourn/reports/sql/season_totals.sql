WITH named AS (
    SELECT *, ['Winter', 'Spring', 'Summer', 'Fall'][month % 12 // 3 + 1] AS season,
           CASE WHEN count(*) OVER series = 12 THEN sum(value) OVER series END AS whole_year
    FROM ${paired_figures}
    WINDOW series AS (PARTITION BY destination, definition, market, year)
)
SELECT destination, definition, market, year, season, sum(value)::BIGINT AS value,
       CASE WHEN whole_year > 0 THEN sum(value) / whole_year END AS year_share,
       CASE WHEN count(year_ago) = 3 AND sum(year_ago) > 0 THEN sum(value) / sum(year_ago) - 1 END
           AS growth
FROM named
GROUP BY destination, definition, market, year, season, whole_year
HAVING count(*) = 3
