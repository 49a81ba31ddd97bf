WITH rebuild AS (
    WITH raw_observations AS (FROM main.raw_observations WHERE year BETWEEN '2017' AND '2025')
    SELECT destination, if(min(month) = 13, 'annual', 'monthly') AS grain
    FROM ${valid_observations}
    GROUP BY ALL
),
refresh AS (
    WITH raw_observations AS (FROM main.raw_observations WHERE year BETWEEN '2023' AND '2025')
    SELECT destination, if(min(month) = 13, 'annual', 'monthly') AS grain,
           count(*) FILTER (month = 13) AS annual_rows
    FROM ${valid_observations}
    GROUP BY ALL
)
SELECT destination, coalesce(rebuild.grain, 'none') AS rebuild_grain,
       coalesce(refresh.grain, 'none') AS refresh_grain,
       if(rebuild.grain = 'monthly', coalesce(annual_rows, 0), 0) AS extra_annual_rows
FROM (SELECT DISTINCT destination FROM ${decoded_observations} WHERE year BETWEEN 2017 AND 2025)
LEFT JOIN rebuild USING (destination)
LEFT JOIN refresh USING (destination)
