SELECT * EXCLUDE (outcome) FROM ${geo_cache_refresh}
