SELECT payload_id, destination_code, definition, market_code, year, month, value
FROM ${parsed_observations}
WHERE is_current
