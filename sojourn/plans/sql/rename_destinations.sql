WITH cities AS ${destination_dim},
bearers AS (
    SELECT entry.label AS old_label, arg_max(code, position) AS code,
           arg_max(cities.label, position) AS new_label
    FROM ${code_entries} AS entry JOIN cities USING (code)
    WHERE kind = 'destination'
    GROUP BY entry.label
),
held AS (
    SELECT destination AS old_label, true AS is_fact FROM stored_facts
    UNION ALL
    SELECT destination, false FROM stored_population WHERE destination IS NOT NULL
)
SELECT old_label, code, new_label, count(*) FILTER (is_fact) AS fact_rows,
       count(*) FILTER (NOT is_fact) AS population_rows
FROM held LEFT JOIN bearers USING (old_label)
WHERE old_label NOT IN (SELECT label FROM cities)
GROUP BY ALL
