WITH pairs AS (
    SELECT destination, definition, market, year, sum(value) AS later, sum(year_ago) AS earlier
    FROM ${paired_figures}
    WHERE year_ago IS NOT NULL AND market <> 'Total foreign and domestic'
    GROUP BY ALL
    HAVING later > 0 AND earlier > 0
),
compared AS (
    SELECT *, sum(later) OVER origin / sum(earlier) OVER origin AS rise,
           sum(later) OVER league / sum(earlier) OVER league AS trend
    FROM pairs
    WINDOW league AS (PARTITION BY year, definition[1]),
           origin AS (PARTITION BY year, definition[1], market)
)
SELECT destination, definition, year, count(*) AS markets, sum(later)::BIGINT AS value,
       sum(earlier)::BIGINT AS previous_value, sum(earlier * rise) AS expected,
       min(trend) AS trend_factor, expected / (previous_value * trend_factor) AS mix_factor,
       value / expected AS city_factor
FROM compared
GROUP BY destination, definition, year
