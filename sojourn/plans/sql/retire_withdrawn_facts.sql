WITH responses AS (SELECT * FROM ${screened_payloads} WHERE definition = 'N:A'),
cities AS ${destination_dim},
covered AS (
    SELECT destination_code AS code, year
    FROM responses AS usable
    WHERE status = 'ok'
    GROUP BY destination_code, year
    HAVING count(DISTINCT page) = (
        SELECT count(DISTINCT page) FROM responses WHERE destination_code = usable.destination_code)
),
complete AS (
    SELECT label AS destination, year
    FROM covered JOIN cities AS listed USING (code)
    GROUP BY label, year
    HAVING count(*) = (SELECT count(*) FROM cities WHERE label = listed.label)
),
source AS (
    WITH raw_observations AS ${observation_extract}
    SELECT destination, definition, market, year,
           count(DISTINCT month) FILTER (month <= 12) AS months,
           max(month) FILTER (month <= 12) AS last_month, bool_or(month = 13) AS has_annual
    FROM ${keyed_observations}
    WHERE figure IS NOT NULL
    GROUP BY ALL
)
SELECT stored_facts.*,
       CASE WHEN month <> 13 AND months <> last_month THEN 'broken_series' ELSE 'withdrawn' END AS reason
FROM stored_facts
SEMI JOIN complete USING (destination, year)
LEFT JOIN source USING (destination, definition, market, year)
WHERE market IN (SELECT label FROM ${market_dim})
  AND CASE WHEN month BETWEEN 1 AND 12 THEN months = last_month AND month <= last_month
           WHEN month = 99 THEN months = 12
           WHEN month = 13 THEN has_annual
           ELSE true END IS NOT true
