WITH RECURSIVE links AS (SELECT * FROM ${city_distances} WHERE distance_km <= 15),
reach AS (
    SELECT destination, neighbour FROM links
    UNION
    SELECT reach.destination, links.neighbour FROM reach JOIN links ON links.destination = reach.neighbour
),
members AS (SELECT destination, min(neighbour) AS region FROM reach GROUP BY ALL),
stays AS (
    SELECT destination, sum(value) AS value
    FROM ${monthly_figures}
    WHERE year = 2024 AND market = 'Total foreign and domestic' AND definition LIKE 'N%'
    GROUP BY ALL
)
SELECT destination, region, count(*) OVER whole AS cities,
       coalesce(sum(value) OVER whole, 0)::BIGINT AS nights
FROM members LEFT JOIN stays USING (destination)
WINDOW whole AS (PARTITION BY region)
