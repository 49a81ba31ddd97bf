SELECT destination, definition, year, 'Premier League City' AS city_category
FROM ${yearly_totals}
WHERE market = 'Total foreign and domestic' AND total >= 2000000
