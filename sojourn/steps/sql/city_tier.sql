SELECT * EXCLUDE (date, season) FROM ${labelled_observations} WHERE month <> 99
