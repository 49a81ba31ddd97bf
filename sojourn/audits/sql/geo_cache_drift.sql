WITH pairs AS (
    SELECT destination, country AS cached_country,
           string_split(coalesce(display_name, ''), ', ')[-1] AS found_country,
           geo_cache.latitude, geo_cache.longitude,
           gazetteer.latitude AS other_latitude, gazetteer.longitude AS other_longitude
    FROM geo_cache
    LEFT JOIN place_aliases USING (destination)
    JOIN gazetteer ON gazetteer.query = coalesce(place_aliases.query, destination)
    WHERE country IS NOT NULL
)
SELECT destination, cached_country, found_country, distance_km
FROM ${pair_distances}
WHERE cached_country <> found_country OR distance_km > 50
