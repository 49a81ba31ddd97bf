SELECT * EXCLUDE (outcome) FROM ${geo_cache_refresh} WHERE outcome <> 'kept'
