SELECT * EXCLUDE (date, city_category) FROM ${labelled_observations} WHERE month <= 12
