WITH requests AS (
    SELECT code AS destination_code, 'N:A' AS definition, unnest(range(2023, 2026)) AS year
    FROM ${destination_dim}
    UNION ALL
    SELECT destination_code, scope, unnest(range(2024, 2026)) FROM ${population_scopes}
),
counted AS (
    SELECT destination_code, definition, year, count(payload_id) AS responses,
           count(DISTINCT page) AS pages,
           count(DISTINCT page) FILTER (status = 'ok') AS usable_pages
    FROM requests LEFT JOIN ${screened_payloads} USING (destination_code, definition, year)
    GROUP BY ALL
)
SELECT *, CASE WHEN responses = 0 THEN 'missing' WHEN usable_pages = 0 THEN 'failed'
               WHEN usable_pages < pages THEN 'partial' ELSE 'landed' END AS state
FROM counted
