-- The rows of `pairs` with the great-circle distance between their two places.
SELECT *, CASE WHEN isfinite(latitude + longitude + other_latitude + other_longitude)
    THEN 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(other_latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(other_latitude))
            * pow(sin(radians(other_longitude - longitude) / 2), 2))))
    END AS distance_km
FROM pairs
