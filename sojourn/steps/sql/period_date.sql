SELECT *, CASE WHEN month = 13 THEN make_date(year, 12, 31) ELSE make_date(year, month, 1) END AS date
FROM ${typed_periods}
