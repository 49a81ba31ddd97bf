-- The distances between cached cities that are less than half a degree of latitude, 55 km, apart.
WITH cities AS (
    SELECT * FROM geo_cache WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT cities.*, other.destination AS neighbour, other.latitude AS other_latitude,
           other.longitude AS other_longitude
    FROM cities
    JOIN cities AS other ON other.latitude BETWEEN cities.latitude - 0.5 AND cities.latitude + 0.5
)
SELECT destination, neighbour, distance_km FROM ${pair_distances}
