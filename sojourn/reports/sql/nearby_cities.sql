SELECT destination,
       row_number() OVER (PARTITION BY destination ORDER BY distance_km, neighbour) AS position,
       neighbour, distance_km
FROM ${city_distances}
WHERE destination <> neighbour AND distance_km <= 50
QUALIFY position <= 3
