-- Every row of the extract, with what can be read from it.
SELECT raw.*, cities.label AS destination, markets.label AS market,
       CASE WHEN regexp_full_match(year, '[1-9][0-9]{3}') THEN try_cast(year AS BIGINT) END
           AS year_number,
       CASE WHEN regexp_full_match(month, '[0-9]{1,2}') AND try_cast(month AS BIGINT) BETWEEN 1 AND 13
           THEN try_cast(month AS BIGINT) END AS month_number,
       CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           THEN try_cast(value AS DOUBLE) END AS number,
       CASE WHEN abs(number) < 1e15
                 AND if(month_number = 13, regexp_full_match(value, '\s*[+-]?[0-9]+\s*'), number > 0)
           THEN trunc(number)::BIGINT END AS figure
FROM raw_observations AS raw
LEFT JOIN ${destination_dim} AS cities ON cities.code = destination_code
LEFT JOIN ${market_dim} AS markets ON markets.code = market_code
