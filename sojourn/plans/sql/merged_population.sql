-- The stored population after merging the rows of `offered` whose key occurs once.
WITH accepted AS (
    SELECT * FROM offered QUALIFY count(*) OVER (PARTITION BY destination, definition, year) = 1
)
SELECT held.* REPLACE (coalesce(accepted.population, held.population) AS population)
FROM stored_population AS held LEFT JOIN accepted USING (destination, definition, year)
UNION ALL
SELECT * FROM accepted ANTI JOIN stored_population USING (destination, definition, year)
