SELECT destination, definition, market, year, city_category, value
FROM ${labelled_observations}
WHERE month = 99
