-- The gazetteer's answer for each destination of `batch` that the cache has no country for.
SELECT destination,
       CASE WHEN gazetteer.query IS NOT NULL THEN string_split(coalesce(display_name, ''), ', ')[-1] END
           AS country,
       if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude
FROM (SELECT DISTINCT destination FROM batch)
LEFT JOIN place_aliases USING (destination)
LEFT JOIN gazetteer ON gazetteer.query = coalesce(place_aliases.query, destination)
WHERE destination NOT IN (SELECT destination FROM geo_cache WHERE country IS NOT NULL)
