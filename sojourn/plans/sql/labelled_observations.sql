-- The valid observations with season and tier, and the full-year rows.
WITH named AS (
    SELECT *, CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month <= 5 THEN 'Spring'
                   WHEN month <= 8 THEN 'Summer' WHEN month <= 11 THEN 'Fall'
                   ELSE 'Full year' END AS name
    FROM ${valid_observations}
),
labelled AS (
    SELECT * EXCLUDE (name),
           if(sum(if(market = 'Total foreign and domestic', value, 0))
                  OVER (PARTITION BY destination, definition, year) >= 2000000,
              'Premier League City', 'Second Division City') AS city_category,
           CASE WHEN month = 13 OR count(DISTINCT month)
                    OVER (PARTITION BY destination, definition, market, year, name) = 3
               THEN name END AS season
    FROM named
)
SELECT * FROM labelled
UNION ALL
SELECT destination, definition, market, year, 99, sum(value)::BIGINT, make_date(year, 1, 1),
       city_category, 'Full year'
FROM labelled
GROUP BY destination, definition, market, year, city_category
HAVING count(DISTINCT season) = 4
