-- The figures of the current responses to requests for listed cities.
SELECT * FROM ${parsed_observations}
WHERE is_current AND requested_code IN (SELECT code FROM ${destination_dim})
