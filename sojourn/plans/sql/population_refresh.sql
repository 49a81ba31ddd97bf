WITH offered AS (SELECT * FROM ${population_rebuild} WHERE year BETWEEN 2024 AND 2025)
SELECT * FROM ${merged_population}
