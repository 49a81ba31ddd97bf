SELECT destination, year, date, population
FROM ${population_figures} JOIN ${population_scopes} USING (destination_code, scope)
