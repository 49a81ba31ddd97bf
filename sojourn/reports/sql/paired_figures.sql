-- Each monthly figure beside that of a year ago.
WITH figures AS ${monthly_figures}
SELECT figures.*, earlier.value AS year_ago
FROM figures
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM figures) AS earlier
    USING (destination, definition, market, year, month)
