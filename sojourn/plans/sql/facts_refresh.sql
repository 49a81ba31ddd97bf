WITH raw_observations AS (
    SELECT * FROM ${listed_observations} WHERE requested_year BETWEEN 2023 AND 2025
),
accepted AS ${unrepeated_facts}
SELECT * EXCLUDE (action) FROM ${merged_facts}
