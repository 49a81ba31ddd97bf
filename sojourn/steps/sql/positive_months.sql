SELECT * FROM ${coerce_measure} WHERE value > 0
