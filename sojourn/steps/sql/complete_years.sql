SELECT * EXCLUDE (season) FROM ${complete_seasons}
QUALIFY count(DISTINCT season) OVER (PARTITION BY destination, definition, market, year) = 4
