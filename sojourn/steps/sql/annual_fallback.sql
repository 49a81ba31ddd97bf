SELECT * EXCLUDE (date) FROM ${valid_observations} WHERE month = 13
