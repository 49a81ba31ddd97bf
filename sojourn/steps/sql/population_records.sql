SELECT payload_id, requested_code AS destination_code, selector AS scope, requested_year AS year,
       make_date(requested_year, 1, 1) AS date,
       CASE WHEN regexp_full_match(children[1].value, '\s*[+-]?0*[0-9]{1,15}\s*')
           THEN try_cast(children[1].value AS BIGINT) END AS population,
       CASE WHEN children[1].value IS NULL THEN 'missing_value'
            WHEN population IS NULL THEN 'bad_population' END AS reason
FROM ${parsed_records}
WHERE selector IN ('POP', 'POPS')
