SELECT * EXCLUDE (city_category) FROM ${labelled_observations} WHERE month IN (13, 99)
