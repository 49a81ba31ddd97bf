SELECT DISTINCT destination FROM ${geo_lookup} WHERE country IS NULL
