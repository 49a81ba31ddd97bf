SELECT years.destination, years.definition, years.year, value, counts.year AS population_year,
       population, value / population AS per_resident
FROM ${yearly_values} AS years
LEFT JOIN stored_population AS counts
    ON counts.destination = years.destination AND counts.year <= years.year AND population > 0
    AND counts.definition
        = if(years.definition LIKE 'N%', 'Bed nights', 'Arrivals') || ' - preferred definition'
WHERE market = 'Total foreign and domestic' AND years.definition[1] IN ('N', 'A')
QUALIFY 1 = row_number() OVER (
    PARTITION BY years.destination, years.definition, years.year
    ORDER BY counts.year DESC, population DESC)
