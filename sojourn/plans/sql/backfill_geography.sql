WITH batch AS (SELECT * FROM stored_facts WHERE country IS NULL)
SELECT batch.* REPLACE (
    coalesce(found.country, cached.country) AS country,
    coalesce(found.latitude, cached.latitude, if(isnan(batch.latitude), NULL, batch.latitude)) AS latitude,
    coalesce(found.longitude, cached.longitude, if(isnan(batch.longitude), NULL, batch.longitude)) AS longitude)
FROM batch
LEFT JOIN ${batch_lookups} AS found USING (destination)
LEFT JOIN ${geo_cache_scan} AS cached USING (destination)
