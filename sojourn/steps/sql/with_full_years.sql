SELECT * FROM ${labelled_observations}
