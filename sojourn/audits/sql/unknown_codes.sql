WITH listed AS ${exclude_codes},
used AS (
    SELECT 'destination' AS kind, destination_code AS code FROM raw_observations
    UNION ALL
    SELECT 'market', market_code FROM raw_observations
),
unlisted AS (
    SELECT kind, code, count(*) AS row_count
    FROM used ANTI JOIN listed USING (kind, code)
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT min(listed.code) FROM listed
    WHERE listed.kind = unlisted.kind AND upper(trim(listed.code, ' ')) = upper(trim(unlisted.code, ' '))
) AS suggestion
FROM unlisted
