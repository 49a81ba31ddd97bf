SELECT * EXCLUDE (date) FROM ${valid_observations} LEFT JOIN ${geo_cache_scan} USING (destination)
