-- The summary of `new_facts` and `new_population`, with the cache as `lookups` leave it.
WITH fact_totals AS (
    SELECT destination, year, count(*) AS n, count(latitude) AS located, sum(value) AS total
    FROM new_facts
    GROUP BY ALL
),
population_totals AS (
    SELECT destination, year, count(*) AS n, sum(population) AS total
    FROM new_population
    WHERE destination IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT destination, year, coalesce(f.n, 0) AS fact_rows, coalesce(located, 0) AS located_rows,
           coalesce(f.total, 0)::BIGINT AS fact_sum, coalesce(p.n, 0) AS population_rows,
           coalesce(p.total, 0)::BIGINT AS population_sum
    FROM fact_totals AS f FULL JOIN population_totals AS p USING (destination, year)
)
SELECT totals.*, coalesce(lookups.country, geo_cache.country) AS country
FROM totals LEFT JOIN lookups USING (destination) LEFT JOIN geo_cache USING (destination)
