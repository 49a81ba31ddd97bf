WITH codes AS (
    SELECT code, arg_max(label, position) AS label, min(position) AS first_listed
    FROM ${code_entries}
    WHERE kind = 'destination' AND NOT list_contains(string_split('${EXCLUDED_DESTINATIONS}', ' '), code)
    GROUP BY code
)
SELECT code, label, first_listed = max(first_listed) OVER (PARTITION BY label) AS preferred
FROM codes
