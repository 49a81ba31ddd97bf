-- Upkeep changes no row, so these are the totals of what the two streams leave.
WITH new_facts AS ${stream_merge_facts},
new_population AS ${stream_population_upsert},
lookups AS (FROM geo_cache)
SELECT * EXCLUDE (country) FROM ${control_totals}
