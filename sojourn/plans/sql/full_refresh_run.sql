WITH new_facts AS ${facts_refresh},
new_population AS (WITH stored_facts AS (FROM new_facts) FROM ${population_refresh}),
lookups AS (
    WITH raw_observations AS (
        SELECT * FROM ${listed_observations} WHERE requested_year BETWEEN 2023 AND 2025
    ),
    batch AS ${valid_observations}
    FROM ${batch_lookups}
)
SELECT * FROM ${control_totals}
