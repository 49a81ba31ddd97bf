SELECT * EXCLUDE (date, city_category, season) FROM ${facts_from_extract} WHERE month <> 99
