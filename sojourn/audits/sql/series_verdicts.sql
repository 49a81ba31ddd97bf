WITH series AS (
    SELECT destination, definition, market, year,
           coalesce(list(DISTINCT month) FILTER (month <= 12 AND figure IS NOT NULL), []) AS present
    FROM ${keyed_observations}
    GROUP BY ALL
)
SELECT * EXCLUDE (present), len(present) AS months, list_max(present) AS last_month,
       list_min(list_filter(range(1, list_max(present)), lambda m: NOT list_contains(present, m)))
           AS first_gap,
       len(list_filter([[12, 1, 2], [3, 4, 5], [6, 7, 8], [9, 10, 11]],
                       lambda season: list_has_all(present, season))) AS seasons,
       CASE WHEN len(present) = 0 THEN 'no_months' WHEN first_gap = 1 THEN 'no_january'
            WHEN first_gap IS NOT NULL THEN 'gap' WHEN len(present) = 12 THEN 'full_year'
            ELSE 'partial_year' END AS verdict
FROM series
