SELECT requested_code AS destination_code, selector AS scope, requested_year AS year,
       make_date(requested_year, 1, 1) AS date, try_cast(children[1].value AS BIGINT) AS population
FROM ${parsed_records}
WHERE selector IN ('POP', 'POPS') AND is_current AND requested_year BETWEEN 1 AND 9999
  AND regexp_full_match(children[1].value, '\s*[+-]?0*[0-9]{1,15}\s*')
