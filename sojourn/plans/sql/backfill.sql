WITH raw_observations AS (
    SELECT * FROM ${listed_observations} WHERE requested_year BETWEEN 2017 AND 2025
),
new_facts AS (WITH accepted AS ${unrepeated_facts} FROM ${merged_facts}),
new_population AS (WITH stored_facts AS (FROM new_facts) FROM ${merge_population}),
lookups AS (WITH batch AS ${valid_observations} FROM ${batch_lookups})
SELECT * FROM ${control_totals}
