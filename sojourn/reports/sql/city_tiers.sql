SELECT destination, definition, year,
       sum(value) FILTER (market = 'Total foreign and domestic')::BIGINT AS total,
       count(DISTINCT month) FILTER (market = 'Total foreign and domestic' AND month <= 12) AS months,
       if(total >= 2000000, 'Premier League City', 'Second Division City') AS city_category
FROM ${valid_observations}
GROUP BY destination, definition, year
