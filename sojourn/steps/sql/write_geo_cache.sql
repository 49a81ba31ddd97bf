WITH batch AS (FROM stored_facts),
lookups AS ${batch_lookups}
SELECT * FROM lookups
UNION ALL
SELECT * FROM ${geo_cache_scan} ANTI JOIN lookups USING (destination)
