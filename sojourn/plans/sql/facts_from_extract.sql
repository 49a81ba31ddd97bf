WITH batch AS ${labelled_observations}
SELECT batch.*,
       coalesce(found.country, cached.country) AS country,
       coalesce(found.latitude, cached.latitude) AS latitude,
       coalesce(found.longitude, cached.longitude) AS longitude
FROM batch
LEFT JOIN ${batch_lookups} AS found USING (destination)
LEFT JOIN ${geo_cache_scan} AS cached USING (destination)
