SELECT destination, year, date,
       unnest(['Bed nights - preferred definition', 'Arrivals - preferred definition']) AS definition,
       population
FROM ${population_figures} JOIN ${population_scopes} USING (destination_code, scope)
