WITH cities AS (
    SELECT definition[1] AS indicator, year, coalesce(nullif(country, ''), 'Unknown') AS land,
           if(value >= 2000000, 'Premier League City', 'Second Division City') AS tier, value, estimated
    FROM ${yearly_values} LEFT JOIN geo_cache USING (destination)
    WHERE market = 'Total foreign and domestic'
    QUALIFY definition = max(definition) OVER (PARTITION BY destination, definition[1], year)
)
SELECT indicator, year,
       CASE WHEN land IS NULL AND tier IS NULL THEN 'all' WHEN land IS NULL THEN 'tier'
            WHEN tier IS NULL THEN 'country' ELSE 'country_tier' END AS level,
       coalesce(land, 'All') AS country, coalesce(tier, 'All') AS city_category,
       count(*) AS destinations, sum(value)::BIGINT AS value,
       sum(if(estimated, value, 0))::BIGINT AS estimated_value
FROM cities
GROUP BY indicator, year, CUBE (land, tier)
