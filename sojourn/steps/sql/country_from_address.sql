SELECT query, string_split(coalesce(display_name, ''), ', ')[-1] AS country,
       if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude
FROM gazetteer
