SELECT payload_id, fetched_at, destination_code, definition, market_code, year, month, value
FROM ${parsed_observations}
