SELECT destination, definition, market, year, count(DISTINCT season) AS seasons
FROM ${complete_seasons}
WHERE season IS NOT NULL
GROUP BY ALL
