WITH offered AS ${population_rebuild}
SELECT * FROM ${merged_population}
