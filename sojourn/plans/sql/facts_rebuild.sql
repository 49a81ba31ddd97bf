WITH raw_observations AS (
    SELECT * FROM ${listed_observations} WHERE requested_year BETWEEN 2017 AND 2025
)
SELECT * FROM ${facts_from_extract}
