WITH geo_cache AS (FROM main.geo_cache LIMIT 0),
new_facts AS ${facts_rebuild},
new_population AS (WITH stored_facts AS (FROM new_facts) FROM ${population_rebuild}),
lookups AS (WITH batch AS (FROM new_facts) FROM ${batch_lookups})
SELECT * FROM ${control_totals}
