WITH batch AS ${valid_observations},
lookups AS ${batch_lookups}
SELECT *, if(country IS NULL, 'unresolved', 'resolved') AS outcome FROM lookups
UNION ALL
SELECT *, 'kept' FROM ${geo_cache_scan} ANTI JOIN lookups USING (destination)
