WITH named AS (
    SELECT *,
           CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                WHEN month IN (6, 7, 8) THEN 'Summer' WHEN month IN (9, 10, 11) THEN 'Fall' END AS name,
           bool_or(month BETWEEN 1 AND 12) OVER (PARTITION BY destination, definition, market, year)
               AS has_months
    FROM stored_facts
),
fresh AS (
    SELECT destination, definition, market, year, month, value, season AS old_season,
           CASE WHEN month IN (13, 99) THEN 'Full year'
                WHEN count(DISTINCT month)
                    OVER (PARTITION BY destination, definition, market, year, name) = 3 THEN name
           END AS season,
           city_category AS old_city_category,
           if(sum(value) FILTER (
                  market = 'Total foreign and domestic' AND month <> 99 AND NOT (month = 13 AND has_months)
              ) OVER (PARTITION BY destination, definition, year) >= 2000000,
              'Premier League City', 'Second Division City') AS city_category
    FROM named
)
SELECT * FROM fresh WHERE season IS DISTINCT FROM old_season OR city_category <> old_city_category
