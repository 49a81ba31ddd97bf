WITH cities AS (
    SELECT destination, definition, year,
           if(sum(value) >= 2000000, 'Premier League City', 'Second Division City') AS city_category,
           sum(value) FILTER (year_ago IS NOT NULL)::BIGINT AS value,
           sum(year_ago)::BIGINT AS previous_value
    FROM ${paired_figures}
    WHERE market = 'Total foreign and domestic'
    GROUP BY ALL
)
SELECT *, value / previous_value - 1 AS growth, count(*) OVER tier AS peers,
       sum(value) OVER tier / sum(previous_value) OVER tier - 1 AS tier_growth,
       median(value / previous_value - 1) OVER tier AS tier_median
FROM cities
WHERE previous_value > 0
WINDOW tier AS (PARTITION BY year, city_category, definition[1])
