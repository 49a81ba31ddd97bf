SELECT destination, definition, min(year) AS first_year, max(year) AS last_year,
       count(*) OVER (PARTITION BY destination) AS definitions,
       row_number() OVER (ORDER BY destination, definition) AS position
FROM stored_facts
WHERE definition LIKE 'N%'
GROUP BY destination, definition
